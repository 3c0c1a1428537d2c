select s.*, case when unhealthy_slis > 0 then 'critical' when degraded_slis > 0.3 * sli_count then 'degraded'
                 else 'healthy' end as operational_status,
       coalesce(trend_direction, 'insufficient_data') as latency_trend, change_percent as latency_change_percent,
       case when round(change_percent, 9) > 5 then 'scale_up' when latency_trend in ('stable', 'improving') then 'monitor'
            else 'no_action' end as recommendation,
       case recommendation when 'scale_up' then 'high' when 'monitor' then 'medium' else 'low' end as priority,
       (case recommendation when 'scale_up' then 0.8 when 'monitor' then 0.7 else 0.9 end)::double as confidence,
       blast_radius, impacted_services, cost_performance_correlation
from (
    select service, count(*)::int as sli_count, count_if(status = 'degraded')::int as degraded_slis,
           count_if(status = 'unhealthy')::int as unhealthy_slis
    from service_sli_status
    group by 1
) s
join dependency_blast_radius b on b.service = s.service
left join service_metric_trends t on t.service = s.service and metric_type = 'latency'
left join cost_of_reliability c on c.service = s.service
