select distinct report_id, pattern_id, service, reported_at, if(status = 'degraded', 'p2', 'p1') as severity, source_report
from (
    select report_id, 'health_' || health_report.overall_status, health_report.overall_status, 'health_report'
    from ops_reports where health_report.overall_status in ('degraded', 'unhealthy')
    union all
    select report_id, 'dashboard_' || dashboard_report.operational_status, dashboard_report.operational_status, 'dashboard_report'
    from ops_reports where dashboard_report.operational_status in ('degraded', 'critical')
    union all
    select report_id, 'sli_' || sli.status || '_' || coalesce(sli.name, 'unknown'), sli.status, 'dashboard_report'
    from (select report_id, unnest(dashboard_report.sli_metrics) as sli from ops_reports)
    where sli.status in ('degraded', 'unhealthy')
    union all
    select report_id, 'rollback_executed', null, 'rollback_report'
    from ops_reports where rollback_report.execution_mode = 'controlled' and rollback_report.execution_enabled
    union all
    select report_id, 'incident_dispatch_failed', null, 'dispatch_report'
    from ops_reports where dispatch_report.incident_webhook_configured and coalesce(dispatch_report.dispatch_status, '') != 'sent'
    union all
    select report_id, 'dead_letter_escalation_failed', null, 'escalation_report'
    from ops_reports where escalation_report.dead_letter_found and coalesce(escalation_report.escalation_status, '') != 'sent'
) found(report_id, pattern_id, status, source_report)
join ops_reports using (report_id)
