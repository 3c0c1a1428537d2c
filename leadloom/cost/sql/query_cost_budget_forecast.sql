select query_tag,
       case when starts_with(lower(query_tag), 'stg_crm_') then 'crm-data'
            when starts_with(lower(query_tag), 'stg_') then 'ingestion'
            when starts_with(lower(query_tag), 'crm_') then 'sales-systems'
            when left(lower(query_tag), 4) in ('fct_', 'dim_') then 'analytics'
            when starts_with(lower(query_tag), 'bi_') then 'reporting' end as team_owner,
       sum(credits_used) as current_monthly_burn, 2 * current_monthly_burn as forecast_end_of_month,
       0.75::double as confidence, if(current_monthly_burn > 0, 'trending-over-budget', 'ok') as allocation_alert
from query_cost_entries
where start_time::date between '2026-06-01' and '2026-06-15'
group by 1
