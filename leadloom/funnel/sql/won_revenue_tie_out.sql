with deals as (
    select *, (select count(*) from funnel_fact f where f.opportunity_id = o.opportunity_id) as leads,
           exists (select 1 from crm_accounts a where a.account = o.account) as is_known,
           exists (select 1 from resolved_lead_accounts l where l.account = o.account
                   and o.engage_date between l.created_at::date and l.created_at::date + 120) as is_candidate
    from enriched_opportunities o
    where deal_stage = 'Won'
)
select coalesce(regional_office, 'Unknown') as regional_office, date_trunc('month', close_date)::date as close_month,
       case when leads > 1 then 'several_leads' when leads = 1 then 'one_lead' when not is_known then 'unknown_account'
            when engage_date is null then 'no_engage_date' when is_candidate then 'other_deal_first'
            else 'no_lead_in_window' end as link_status,
       count(*) as deals, sum(leads)::bigint as linked_leads, sum(coalesce(close_value, 0)) as crm_value,
       sum(coalesce(close_value, 0) * leads) as funnel_value
from deals
group by 1, 2, 3
