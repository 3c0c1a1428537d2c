select if(grouping(channel) = 1, 'feed', 'utm_source') as scope, coalesce(channel, 'all') as scope_key,
       count(recent) as recent_events, max(recent) as latest_created_at,
       date_diff('microsecond', latest_created_at, timestamp '2026-06-16') / 3.6e9 as age_hours,
       case when age_hours is null or age_hours > 96 then 'error' when age_hours > 48 then 'warn' else 'pass' end as status
from (
    select coalesce(utm_source, '') as channel, if(created_at >= timestamp '2026-05-17', created_at, null) as recent
    from staged_leads
)
group by rollup (channel)
