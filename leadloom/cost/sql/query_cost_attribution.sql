select scope, scope_key, count(*) as query_count, sum(elapsed_seconds) as elapsed_seconds,
       sum(bytes_scanned)::bigint as bytes_scanned, sum(e.credits_used) as credits_used,
       coalesce(sum(e.credits_used) / nullif((select sum(credits_used) from query_cost_entries), 0), 0) as credits_share,
       avg(e.credits_used) as avg_credits_per_query
from entries_by_scope e
group by 1, 2
