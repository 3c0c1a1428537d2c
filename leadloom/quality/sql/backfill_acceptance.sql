select criterion, observed::double as observed_value, if(needed = 0, observed = 0, observed >= needed) as passed,
       bool_and(if(needed = 0, observed = 0, observed >= needed)) over () as accepted
from (
    select 'distinct_months', count(distinct metric_month), 6 from executive_overview
    union all select 'rows_total', count(*), 18 from executive_overview
    union all select 'distinct_offices', count(distinct regional_office), 3 from executive_overview
    union all select 'cycle_filled_share', coalesce(avg(if(avg_cycle_days != 0, 1, 0)), 0), 0.8 from executive_overview
    union all select 'stage_age_filled_share', coalesce(avg(if(avg_stage_age_days != 0, 1, 0)), 0), 0.8 from executive_overview
    union all select 'months_failing_volume', count(*), 0 from backfill_monthly_viability where not volume_ok
    union all select 'months_failing_outcomes', count(*), 0 from backfill_monthly_viability where not outcomes_ok
    union all select 'months_failing_unknown', count(*), 0 from backfill_monthly_viability where not unknown_ok
    union all select 'months_failing_rates', count(*), 0 from backfill_monthly_viability where not rates_ok
) t(criterion, observed, needed)
