select query_tag, sum(credits) as current_monthly_burn,
       if(abs(regr_slope(credits, x)) <= 1e-9, 0, regr_slope(credits, x)) as slope,
       regr_intercept(credits, x) as intercept, if(slope > 0, slope, current_monthly_burn / 15) as daily_rate,
       current_monthly_burn + 15 * daily_rate as forecast_end_of_month, 0.825::double as confidence
from (
    select t.query_tag, x, coalesce(sum(credits_used), 0) as credits
    from (select query_tag, unnest(range(15)) as x from query_cost_budget_forecast) t
    left join query_cost_entries e on e.query_tag = t.query_tag and start_time::date - date '2026-06-01' = x
    group by 1, 2
)
group by 1
