select service, sli_name, current_value, slo_threshold,
       case when current_value <= slo_threshold then 'healthy' when current_value <= tolerated then 'degraded'
            else 'unhealthy' end as status,
       observed_at as last_observed_at
from (
    select *, unnest(['data_freshness', 'transformation_latency', 'cost_per_record']) as sli_name,
           unnest([age_hours, latency / 60, cost]) as current_value,
           unnest([24, 120, 0.001])::double as slo_threshold, unnest([36, 180, 0.0015])::double as tolerated
    from run_measures
)
where current_value is not null
qualify row_number() over (partition by service, sli_name order by observed_at desc, run_id desc) = 1
