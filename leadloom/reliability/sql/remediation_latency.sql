select report_id, service, detected_at, acknowledged_at, mitigated_at,
       if(acknowledged_at >= detected_at, date_diff('microsecond', detected_at, acknowledged_at) / 6e7, null)
           as detection_to_ack_minutes,
       if(mitigated_at >= detected_at, date_diff('microsecond', detected_at, mitigated_at) / 6e7, null)
           as detection_to_mitigation_minutes
from ops_reports
left join (
    select report_id,
           arg_min(logged, place) filter (lower(entry.event_type) in ('pattern_detected', 'health_signal')) as detected_at,
           arg_min(logged, place) filter (contains(lower(entry.summary), 'acknowledge incident')) as acknowledged_at,
           arg_min(logged, place) filter (regexp_matches(lower(entry.summary),
               'validate rollback stabilization|regenerate strict operational dashboard|run targeted production health checks|retry'
           )) as mitigated_at
    from (
        select *, $moment(entry.timestamp_utc) as logged
        from (select report_id, unnest(incident_timeline) as entry, generate_subscripts(incident_timeline, 1) as place from ops_reports)
    )
    where logged is not null
    group by 1
) using (report_id)
