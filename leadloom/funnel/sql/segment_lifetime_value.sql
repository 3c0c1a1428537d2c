select coalesce(nullif(sector, ''), 'unknown') as sector, date_trunc('quarter', engaged_at)::date as engaged_quarter,
       count(*) as won_leads, count(distinct opportunity_id) as won_deals, avg(close_value) as avg_won_value,
       1.5 * avg_won_value as ltv_proxy
from funnel_fact
where deal_stage = 'Won'
group by 1, 2
