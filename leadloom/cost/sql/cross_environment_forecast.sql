with months as (
    select environment, date_trunc('month', start_time)::date as cost_month, sum(credits_used) as credits
    from query_cost_entries
    group by 1, 2
)
select m.environment, m.cost_month, m.credits as monthly_credits, 5 * m.credits as estimated_prod_today,
       5 * (m.credits + 0.5) as estimated_prod_steady, coalesce(p.credits, 0) as actual_prod_credits,
       if(p.credits > 0, 5 * m.credits - p.credits, 0) as forecast_impact,
       if(p.credits > 0, 100 * forecast_impact / p.credits, 0) as forecast_impact_pct,
       0.75 + 0.05 / greatest(m.credits, 1) as confidence
from months m
left join months p on p.cost_month = m.cost_month and p.environment = 'prod'
where m.environment in ('staging', 'ci', 'dev')
