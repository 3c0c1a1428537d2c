select *, lag(metric_month) over w as previous_month,
       total_opportunities - lag(total_opportunities) over w as total_delta,
       100 * (win_rate - lag(win_rate) over w) as win_rate_delta_pp,
       100 * (leakage_ratio - lag(leakage_ratio) over w) as leakage_delta_pp,
       avg_cycle_days - lag(avg_cycle_days) over w as cycle_delta_days,
       metric_month = max(metric_month) over () as is_latest
from (
    select metric_month, sum(total_opportunities)::bigint as total_opportunities, avg(win_rate) as win_rate,
           avg(leakage_ratio) as leakage_ratio, avg(avg_cycle_days) as avg_cycle_days
    from executive_overview
    group by 1
)
window w as (order by metric_month)
