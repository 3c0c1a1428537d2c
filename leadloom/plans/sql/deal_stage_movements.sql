with steps as (
    select day as snapshot_date, lag(day) over (order by day) as previous_date
    from (select extract_date as day from crm_opportunity_extracts where day < '2026-06-16' union select date '2026-06-16')
    qualify previous_date is not null
), earlier as (
    select * from opportunity_history_snapshot
    join steps on valid_from <= previous_date and coalesce(valid_to > previous_date, true)
), later as (
    select * from opportunity_history_snapshot
    join steps on valid_from <= snapshot_date and coalesce(valid_to > snapshot_date, true)
), firsts as (
    select opportunity_id, min(valid_from) as first_seen from opportunity_history_snapshot group by 1
)
select snapshot_date, previous_date,
       case when later.valid_from is null then 'removed'
            when earlier.valid_from is null then if(first_seen < previous_date, 'returned', 'added')
            when earlier.deal_stage is not distinct from later.deal_stage then 'stayed' else 'moved' end as movement,
       earlier.deal_stage as from_stage, later.deal_stage as to_stage, count(*) as deals,
       coalesce(sum(earlier.close_value), 0) as value_before, coalesce(sum(later.close_value), 0) as value_after
from earlier
full join later using (opportunity_id, snapshot_date, previous_date)
join firsts using (opportunity_id)
group by all
