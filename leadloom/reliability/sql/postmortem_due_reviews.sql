select report_id, service, reported_at, 'postmortem_due' as review_state,
       len([entry for entry in incident_timeline if lower(entry.event_type) = 'pattern_detected'])::int as logged_patterns,
       detected_at, mitigated_at
from ops_reports
join incident_operations_report using (report_id, service)
join remediation_latency using (report_id, service)
where not incident_open and logged_patterns > 0
