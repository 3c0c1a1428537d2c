with sums as (
    select start_time::date as cost_day, scope, scope_key, sum(credits_used) as credits, sum(elapsed_seconds) as elapsed
    from entries_by_scope
    group by 1, 2, 3
),
days as (
    select d.cost_day, d.credits as credits_used, d.elapsed as elapsed_seconds, count(h.cost_day)::int as history_days,
           avg(h.credits) as baseline_credits, avg(h.elapsed) as baseline_elapsed, max(h.cost_day) as previous_day
    from sums d
    left join sums h on h.scope = d.scope and h.cost_day < d.cost_day and h.credits + h.elapsed > 0
    where d.scope = 'totals'
    group by 1, 2, 3
),
gate as (
    select d.cost_day,
           bool_or(coalesce(c.scope = 'query_tag' and b.scope is null
                            or round(100 * (c.credits - b.credits) / nullif(b.credits, 0), 9) > 20
                            or round(100 * (c.elapsed - b.elapsed) / nullif(b.elapsed, 0), 9) > 25, false)) as blocked
    from days d
    join sums c on c.cost_day = d.cost_day
    left join sums b on b.cost_day = previous_day and b.scope = c.scope and b.scope_key = c.scope_key
    where history_days > 0
    group by 1
)
select days.* exclude (previous_day),
       100 * (credits_used - baseline_credits) / nullif(baseline_credits, 0) as credits_delta_pct,
       100 * (elapsed_seconds - baseline_elapsed) / nullif(baseline_elapsed, 0) as elapsed_delta_pct,
       coalesce(round(credits_delta_pct, 9) > 20 or round(elapsed_delta_pct, 9) > 25, false) as expected_blocked,
       blocked as observed_blocked, expected_blocked = blocked as is_aligned
from days
left join gate using (cost_day)
