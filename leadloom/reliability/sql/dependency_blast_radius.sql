select *, case when service not in (select service from service_dependencies) then 'unknown'
               when impacted_services >= 5 then 'high' when impacted_services >= 2 then 'medium'
               when impacted_services = 1 then 'low' else 'none' end as blast_radius
from (
    select s.service, coalesce(list(distinct target order by target) filter (target is not null), []) as at_risk_dependencies,
           count(distinct target)::int as impacted_services
    from service_sli_status s
    left join dependency_edges e on e.service = s.service and e.sli_name = s.sli_name and status != 'healthy'
    group by 1
)
