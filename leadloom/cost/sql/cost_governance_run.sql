select query_tag, credits_used,
       query_tag in (select scope_key from query_cost_regression_check where scope = 'query_tag' and is_regression)
           as is_regression,
       query_tag in (select query_tag from new_query_tags) as is_new_tag,
       team_owner, forecast_end_of_month, allocation_alert,
       coalesce(items, 0) as backlog_items, coalesce(savings, 0) as expected_savings,
       exists (select 1 from query_cost_regression_check checked where checked.is_regression)
           or exists (select 1 from new_query_tags) as blocked,
       (select estimated_prod_today - 35 from cross_environment_forecast
        where environment = 'staging' and cost_month = '2026-06-01') as production_impact
from (select scope_key as query_tag, credits_used from query_cost_attribution where scope = 'query_tag')
left join query_cost_budget_forecast using (query_tag)
left join (
    select query_tag, count(*) as items, sum(expected_savings) as savings from cost_optimization_backlog group by 1
) using (query_tag)
