select report_id, service, highest_severity,
       unnest(['primary-on-call', 'incident-tickets'] || if(highest_severity = 'p1', ['secondary-on-call'], [])) as recipient
from oncall_runbook_report
where incident_required
