select p.report_id, p.pattern_id, p.severity, count(h.report_id) as repeats,
       coalesce(sum(pow(0.5, date_diff('microsecond', h.reported_at, p.reported_at) / 3.6e9 / 24)), 0) as weight
from failure_patterns p
left join failure_patterns h
       on h.service = p.service and h.pattern_id = p.pattern_id
      and h.reported_at < p.reported_at and h.reported_at >= p.reported_at - interval 168 hour
group by 1, 2, 3
