select report_id, service, count(pattern_id)::int as pattern_count, avg(if(repeats >= 3, 1, 0)) as fatigue_score,
       avg(if(round(weight, 9) >= 3, 1, 0)) as decayed_fatigue_score, coalesce(max(weight), 0) as peak_weight
from ops_reports
left join pattern_history using (report_id)
group by 1, 2
