select query_id, query_tag, credits_used / 2 as expected_savings, 2::double as effort_hours, credits_used / 4 as roi,
       row_number() over (order by credits_used desc, query_id) as roi_rank, 'draft' as status,
       sum(credits_used / 2) over () as total_potential_savings
from query_cost_entries
where credits_used >= 15 and bytes_scanned >= 100000
