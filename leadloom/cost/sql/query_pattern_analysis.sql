select query_id, (row_number() over (order by credits_used desc, elapsed_seconds desc, query_id))::int as cost_rank,
       query_tag, bytes_scanned, elapsed_seconds, credits_used, greatest(bytes_scanned // 100, 1) as estimated_rows,
       bytes_scanned / estimated_rows as bytes_per_row,
       bytes_per_row > 1000000 or credits_used >= 15 and bytes_scanned >= 100000 as has_hint,
       if(has_hint, credits_used / 2, null) as estimated_credits_saved
from query_cost_entries
qualify cost_rank <= 20
