select leakage_reason, regional_office, count(*) as leakage_events, avg(current_stage_age_days) as avg_stage_age_days
from funnel_fact
where is_leakage_point
group by 1, 2
