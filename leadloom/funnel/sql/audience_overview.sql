select audience, coalesce(regional_office, 'Unknown') as regional_office,
       date_trunc('month', coalesce(engaged_at, lead_created_at))::date as metric_month,
       count(*) as total_opportunities, count(*) filter (deal_stage = 'Won') as won_opportunities,
       count(*) filter (deal_stage = 'Lost') as lost_opportunities,
       count(*) filter (is_leakage_point) as leakage_points,
       avg(total_cycle_days) as avg_cycle_days, avg(current_stage_age_days) as avg_stage_age_days,
       won_opportunities / total_opportunities as win_rate, leakage_points / total_opportunities as leakage_ratio
from (
    select *, 'executive' as audience from funnel_fact
    union all
    select *, 'public-sector' from funnel_fact
    where regexp_matches(sector, '^(federal|state|education|nonprofit)$|gov|public|municip')
)
group by 1, 2, 3
