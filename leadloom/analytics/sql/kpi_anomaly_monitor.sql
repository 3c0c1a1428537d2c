with series as (
    select regional_office, metric_name, max(metric_month) as latest_month, list(value order by metric_month) as points
    from (
        select regional_office, metric_month, unnest(['win_rate', 'leakage_ratio', 'avg_cycle_days']) as metric_name,
               unnest([win_rate, leakage_ratio, avg_cycle_days]) as value
        from executive_overview
    )
    where value is not null
    group by 1, 2
    having count(*) >= 4
),
scored as (
    select regional_office, metric_name, latest_month, points[-1] as latest_value,
           list_avg(points[:-2]) as baseline_mean, list_stddev_pop(points[:-2]) as baseline_std,
           latest_value - baseline_mean as delta,
           case when round(baseline_std, 9) > 0 then abs(delta) / baseline_std when round(delta, 9) = 0 then 0 end as z_score,
           case when baseline_mean != 0 then delta / abs(baseline_mean) when delta = 0 then 0 else 1 end as change_pct,
           case when z_score is null or round(abs(change_pct), 9) >= 0.5 then 'critical'
                when round(z_score, 9) >= 3 or round(abs(change_pct), 9) >= 0.3 then 'high'
                when round(z_score, 9) >= 2 or round(abs(change_pct), 9) >= 0.2 then 'medium' end as severity
    from series
)
select * exclude (delta), if(delta < 0, 'decrease', 'increase') as direction,
       (row_number() over (order by severity desc, regional_office desc, metric_name desc))::int as finding_rank
from scored
where severity is not null
