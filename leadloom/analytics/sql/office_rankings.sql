select metric_month, regional_office, total_opportunities, leakage_ratio, win_rate, avg_stage_age_days,
       (rank() over (partition by metric_month order by leakage_ratio desc))::int as leakage_rank,
       (rank() over (partition by metric_month order by win_rate desc))::int as win_rate_rank,
       coalesce(avg_stage_age_days > 10, false) as is_prolonged,
       if(is_prolonged, rank() over (order by avg_stage_age_days desc), null)::int as stage_age_rank
from executive_overview
where metric_month >= date '2025-12-01'
