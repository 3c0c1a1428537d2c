select regional_office, metric_month, total_opportunities, win_rate, leakage_ratio, avg_cycle_days,
       prior_leakage_ratio, 100 * (leakage_ratio - prior_leakage_ratio) as leakage_delta_pp,
       won_opportunities + lost_opportunities as closed_outcomes,
       case when closed_outcomes < 3 then 'Insufficient Data'
            when leakage_ratio >= 0.5 or win_rate <= 0.25 or avg_cycle_days >= 60 then 'Intervene'
            else 'Monitor' end as action_status,
       (row_number() over (order by leakage_ratio desc, regional_office))::int as leakage_rank,
       leakage_rank <= 8 as is_top_leak
from (
    select *, lag(leakage_ratio) over (partition by regional_office order by metric_month) as prior_leakage_ratio
    from executive_overview
    qualify metric_month = max(metric_month) over ()
)
