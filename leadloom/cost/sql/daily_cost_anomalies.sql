with tags as (
    select query_tag, max(day) as current_day, arg_max(credits, day) as current_credits,
           list_sort(list(credits order by day desc)[2:]) as h, count(*) - 1 as n
    from (select query_tag, start_time::date as day, round(sum(credits_used), 9) as credits from query_cost_entries group by 1, 2)
    group by 1
),
quartiles as (
    select *, (n + 1) // 4 as a, 3 * (n + 1) // 4 as b,
           h[a] + ((n + 1) / 4 - a) * (h[a + 1] - h[a]) as q1, h[b] + (3 * (n + 1) / 4 - b) * (h[b + 1] - h[b]) as q3,
           (select count(*) from unnest(h) u(value) where value < current_credits) as below
    from tags
)
select query_tag, current_day, current_credits, n::int as history_days,
       if(h[1] < h[-1], (current_credits - list_avg(h)) / list_stddev_samp(h), 0) as z_score,
       if(n < 4, h[1], q1 - 1.5 * (q3 - q1)) as lower_bound, if(n < 4, h[-1], q3 + 1.5 * (q3 - q1)) as upper_bound,
       100 * below / (n + 1) as percentile_rank,
       case when n = 0 then 'insufficient-history'
            when round(abs(z_score), 9) > 3
              or current_credits not between round(lower_bound, 9) and round(upper_bound, 9) then 'anomaly'
            else 'ok' end as status
from quartiles
