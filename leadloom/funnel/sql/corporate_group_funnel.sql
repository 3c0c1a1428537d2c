with members as (select ultimate_parent, f.* from funnel_fact f join account_ultimate_parent using (account))
select ultimate_parent, accounts, max_depth, count(lead_id) as leads, count(opportunity_id) as engaged_leads,
       count(*) filter (is_leakage_point) as leakage_points, leakage_points / nullif(leads, 0) as leakage_ratio,
       coalesce(max(deals), 0) as won_deals, coalesce(max(deal_value), 0) as won_value
from (select ultimate_parent, count(*) as accounts, max(depth) as max_depth from account_ultimate_parent group by 1)
left join members using (ultimate_parent)
left join (
    select ultimate_parent, count(*) as deals, sum(close_value) as deal_value
    from (select distinct ultimate_parent, opportunity_id, close_value from members where deal_stage = 'Won')
    group by 1
) using (ultimate_parent)
group by 1, 2, 3
