with exported as (
    select opportunity_id, nullif(trim(account, ' '), '') as account, deal_stage, $date(engage_date) as engaged,
           $date(close_date) as closed, $number(close_value) as amount
    from crm_opportunity_extracts
    qualify extract_date = max(extract_date) over ()
),
replica as (
    select deal_stage, closed - created_at::date as total_cycle_days,
           coalesce(coalesce(deal_stage, '') not in ('Won', 'Lost') and date '2026-06-16' - engaged > 10
                    or deal_stage = 'Lost' and coalesce(amount, 0) = 0, false) as is_leakage_point
    from resolved_lead_accounts l
    left join exported o on o.account = l.account and engaged between created_at::date and created_at::date + 120
    qualify row_number() over (partition by lead_id order by engaged, opportunity_id) = 1
)
select *, abs(primary_value - replica_value) as delta,
       coalesce(delta <= 0.02, primary_value is not distinct from replica_value) as passed,
       primary_value is not distinct from replica_value as passed_strict
from (
    select unnest(['win_rate', 'leakage_ratio', 'avg_cycle_days']) as metric_name,
           unnest((select [avg(if(deal_stage = 'Won', 1, 0)), avg(is_leakage_point::int), avg(total_cycle_days)]
                   from funnel_fact)) as primary_value,
           unnest((select [avg(if(deal_stage = 'Won', 1, 0)), avg(is_leakage_point::int), avg(total_cycle_days)]
                   from replica)) as replica_value
)
