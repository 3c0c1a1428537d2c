select query_id, (row_number() over (order by start_time desc, query_id))::int as recency_rank, start_time,
       query_tag, warehouse_name, user_name, elapsed_seconds, bytes_scanned, credits_used
from query_cost_entries
where start_time between timestamp '2026-06-15' and timestamp '2026-06-16'
qualify recency_rank <= 2000
