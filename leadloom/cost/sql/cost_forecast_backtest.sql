with counts as (
    select count(a.query_tag) as alert_tags, count(r.scope_key) as regression_tags,
           count(*) filter (a.query_tag = r.scope_key) as aligned_tags,
           alert_tags - aligned_tags as false_positive_tags, regression_tags - aligned_tags as missed_tags,
           nullif(alert_tags, 0) as m, nullif(regression_tags, 0) as n, aligned_tags / m as p, aligned_tags / n as q,
           pow(1.96, 2) as zz
    from (select query_tag from query_cost_budget_forecast where allocation_alert != 'ok') a
    full join (
        select scope_key from query_cost_regression_check where scope = 'query_tag' and is_regression
        union select query_tag from new_query_tags
    ) r on r.scope_key = a.query_tag
)
select * exclude (m, n, p, q, zz), p as forecast_precision, q as forecast_recall,
       (p + zz / (2 * m) - 1.96 * sqrt(p * (1 - p) / m + zz / (4 * m * m))) / (1 + zz / m) as precision_low,
       (p + zz / (2 * m) + 1.96 * sqrt(p * (1 - p) / m + zz / (4 * m * m))) / (1 + zz / m) as precision_high,
       (q + zz / (2 * n) - 1.96 * sqrt(q * (1 - q) / n + zz / (4 * n * n))) / (1 + zz / n) as recall_low,
       (q + zz / (2 * n) + 1.96 * sqrt(q * (1 - q) / n + zz / (4 * n * n))) / (1 + zz / n) as recall_high,
       if(p + q is null, null, 100 * (1 - least(p, q))) as alignment_gap_pct
from counts
