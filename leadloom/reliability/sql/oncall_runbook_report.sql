select report_id, service, count(pattern_id)::int as detected_patterns,
       (count(*) filter (repeats >= 3))::int as suppressed_patterns,
       coalesce(list(pattern_id order by pattern_id) filter (repeats < 3), []) as active_patterns,
       (count(*) filter (repeats < 3 and severity = 'p2' and promote))::int as promoted_patterns,
       min(if(promote, 'p1', severity)) filter (repeats < 3) as highest_severity,
       highest_severity is not null as incident_required,
       case when incident_required then 'incident' when bool_and(is_bare) then 'skipped' else 'healthy' end as runbook_status
from (
    select report_id, service,
           dashboard_report.blast_radius = 'high' or health_report.overall_status in ('degraded', 'unhealthy')
               and dashboard_report.operational_status in ('degraded', 'critical') as promote,
           health_report is null and dashboard_report is null and rollback_report is null
               and dispatch_report is null and escalation_report is null as is_bare
    from ops_reports
)
left join pattern_history using (report_id)
group by 1, 2
