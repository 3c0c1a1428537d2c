select *, case when measured_value <= limit_value then 'healthy' when measured_value <= 1.5 * limit_value then 'degraded'
               when measured_value is null then 'skipped' else 'unhealthy' end as status,
       if(measured_value > limit_value, 'health_signal', null) as timeline_event
from (
    select run_id, unnest(['data_freshness', 'job_duration']) as check_type, service, observed_at,
           unnest([age_hours, latency / 60]) as measured_value, unnest([24, 120])::double as limit_value
    from run_measures
)
