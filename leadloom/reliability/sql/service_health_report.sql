select service, observed_at::date as report_date, count(*) as total_checks,
       count(*) filter (status = 'healthy') as healthy_checks, count(*) filter (status = 'degraded') as degraded_checks,
       count(*) filter (status = 'unhealthy') as unhealthy_checks, count(*) filter (status = 'skipped') as skipped_checks,
       arg_min(status, list_position(['unhealthy', 'degraded', 'healthy', 'skipped'], status)) as overall_status,
       (15 * degraded_checks + 45 * unhealthy_checks)::double as consumed_minutes,
       greatest(720 - consumed_minutes, 0) as remaining_minutes,
       consumed_minutes / 30 as burn_rate_24h, consumed_minutes / 60 as burn_rate_7d,
       case when burn_rate_24h >= 2 then 'critical' when burn_rate_24h >= 1 then 'warning' else 'healthy' end as budget_status
from health_checks
group by 1, 2
