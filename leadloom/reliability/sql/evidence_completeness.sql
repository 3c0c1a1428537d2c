select report_id, service, (5 - len(missing)) / 5 as completeness_score, missing as missing_reports,
       len(missing) <= 1 as is_sufficient
from (
    select *, list_concat(if(health_report is null, ['health_report'], []),
                          if(dashboard_report is null, ['dashboard_report'], []),
                          if(incident_timeline is null, ['runbook_report'], []),
                          if(dispatch_report is null, ['dispatch_report'], []),
                          if(escalation_report is null, ['escalation_report'], [])) as missing
    from ops_reports
)
