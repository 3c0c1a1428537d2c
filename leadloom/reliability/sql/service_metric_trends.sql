select * exclude (recent, earlier),
       case when recent is null then null when earlier = 0 then 0 else 100 * (recent - earlier) / earlier end as change_percent,
       case when change_percent is null then 'insufficient_data' when abs(round(change_percent, 9)) < 2 then 'stable'
            when change_percent > 0 then 'degrading' else 'improving' end as trend_direction
from (
    select service, metric_type, count(*) as data_points, last(value order by observed_at, run_id) as current_value,
           avg(value) as average_value, max(value) as peak_value, min(value) as min_value,
           avg(value) filter (observed_at >= '2026-06-09') as recent, avg(value) filter (observed_at < '2026-06-09') as earlier
    from (select *, unnest(['latency', 'cost_per_record']) as metric_type, unnest([latency, cost]) as value from run_measures)
    where value is not null
    group by 1, 2
)
