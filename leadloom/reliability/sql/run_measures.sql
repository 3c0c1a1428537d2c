select distinct run_id, service, observed_at,
       date_diff('microsecond', $moment(last_updated_utc), observed_at) / 3.6e9 as age_hours,
       if(isfinite(duration_seconds) and duration_seconds > 0, duration_seconds, null) as latency,
       if(isfinite(cost_per_record), nullif(cost_per_record, 0), null) as cost
from service_runs
