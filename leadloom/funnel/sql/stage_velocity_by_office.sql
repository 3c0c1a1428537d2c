select stage_age_bucket, regional_office, count(*) as opportunities, avg(total_cycle_days) as avg_total_cycle_days
from funnel_fact
group by 1, 2
