select metric_name, '1.0.0' as contract_version, date '2026-04-01' as effective_from,
       'approved' as approval_status, grain, time_grain, metric_value
from (
    select 'leakage_ratio', 'lead_opportunity', 'daily', avg(is_leakage_point::int) from funnel_fact
    union all select 'win_rate', 'lead_opportunity', 'daily', avg(if(deal_stage = 'Won', 1, 0)) from funnel_fact
    union all select 'conversion_ratio_lead_to_engaged', 'lead', 'daily', avg((engaged_at is not null)::int) from funnel_fact
    union all select 'avg_cycle_days', 'lead_opportunity', 'monthly', avg(total_cycle_days) from funnel_fact
    union all select 'cac_proxy', 'campaign_period', 'monthly', 1000000 / nullif(count(engaged_at), 0) from funnel_fact
    union all select 'ltv_proxy', 'customer_segment', 'quarterly', 1.5 * avg(close_value) from funnel_fact where deal_stage = 'Won'
) t(metric_name, grain, time_grain, metric_value)
