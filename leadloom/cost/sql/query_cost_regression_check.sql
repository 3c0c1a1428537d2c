select *, bool_or(is_regression) over () or exists (select * from new_query_tags) as blocked
from (
    select scope, scope_key, metric, sum(value) filter (start_time < '2026-05-17') as baseline_value,
           sum(value) filter (start_time >= '2026-05-17') as current_value,
           100 * (current_value - baseline_value) / baseline_value as change_pct,
           if(metric = 'credits_used', 20, 25)::double as threshold_pct,
           round(change_pct, 9) > threshold_pct as is_regression,
           least(100, greatest(0, 100 * change_pct / threshold_pct)) as severity_pct
    from (
        select *, unnest(['credits_used', 'elapsed_seconds']) as metric, unnest([credits_used, elapsed_seconds]) as value
        from entries_by_scope
    )
    group by 1, 2, 3
    having baseline_value > 0 and current_value is not null
)
