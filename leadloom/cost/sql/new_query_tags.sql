select query_tag, min(start_time) as first_seen_at, count(*) as query_count, sum(credits_used) as credits_used,
       sum(elapsed_seconds) as elapsed_seconds
from query_cost_entries
where query_tag not in (select query_tag from query_cost_entries where start_time < '2026-05-17')
group by 1
