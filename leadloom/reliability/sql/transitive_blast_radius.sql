with recursive spread as (
    select service, at_risk_dependencies as reached, least(impacted_services, 1) as hops from dependency_blast_radius
    union all
    select s.service, reached || list(distinct target), hops + 1
    from (select *, unnest(reached) as node from spread) s
    join dependency_edges e on e.service = s.node
    where not list_contains(reached, target)
    group by s.service, reached, hops
)
select service, impacted_services::bigint as direct_services, max(len(reached)) as reached_services, max(hops) as max_hops,
       case when d.blast_radius = 'unknown' then 'unknown' when reached_services >= 5 then 'high'
            when reached_services >= 2 then 'medium' when reached_services = 1 then 'low' else 'none' end as blast_radius
from dependency_blast_radius d
join spread using (service)
group by service, impacted_services, d.blast_radius
