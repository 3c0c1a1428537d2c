with reviews as (
    select *, lower(health_report.overall_status) as health, lower(dashboard_report.operational_status) as dashboard
    from ops_reports
    join incident_operations_report using (report_id, service)
    join evidence_completeness using (report_id, service)
    left join rolling_cost_baseline on cost_day = reported_at::date
), scored as (
    select report_id, service, is_aligned,
           (case when history_days > 0 then 5 when history_days = 0 then 3 else 1 end + (health_report is not null)::int
               + (dashboard_report is not null)::int + (incident_timeline is not null)::int) / 8 as validation_coverage,
           (case $strip(health) when 'ok' then 1 when 'healthy' then 1 when 'degraded' then 0.5 else 0 end
               + case $strip(dashboard) when 'ok' then 1 when 'healthy' then 1 when 'degraded' then 0.5 else 0 end
               + 1 + case when not incident_open then 1 when is_sufficient then 0.75 else 0.5 end) / 4 as readiness_score
    from reviews
)
select * exclude (is_aligned),
       if(validation_coverage < 1, ['artifact_missing'], [])
           || if(validation_coverage < 0.8, ['artifact_coverage_threshold'], [])
           || if(not is_aligned, ['regression_backtest_mismatch'], [])
           || if(readiness_score < 0.7, ['operational_readiness_threshold'], []) as blockers,
       if(blockers = [], 'ok', 'warning') as status
from scored
