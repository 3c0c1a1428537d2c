select service, avg(cost) as avg_cost_per_record, avg(latency / 60) as avg_latency_minutes,
       avg_cost_per_record / avg_latency_minutes as cost_per_latency_minute, count(cost + latency) as paired_runs,
       if(isfinite(corr(cost, latency)), round_even(corr(cost, latency) * (paired_runs - 1) / paired_runs, 3), null)
           as cost_performance_correlation
from run_measures
group by 1
having cost_per_latency_minute is not null
