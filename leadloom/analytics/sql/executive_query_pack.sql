select * replace (
    round(avg_cycle_days::decimal(24, 12), 2)::double as avg_cycle_days,
    round(avg_stage_age_days::decimal(24, 12), 2)::double as avg_stage_age_days,
    round(win_rate::decimal(24, 12), 4)::double as win_rate,
    round(leakage_ratio::decimal(24, 12), 4)::double as leakage_ratio
)
from audience_overview
where metric_month >= date '2025-06-01'
