select *, (bytes_per_row - peer_median) / greatest(1, 0.2 * peer_median) as deviation_sigma,
       least(70, 10 * (deviation_sigma - 2)) as estimated_savings_pct
from (
    select query_id, query_tag, bytes_scanned / rows_produced as bytes_per_row,
           median(bytes_scanned / rows_produced) over (partition by query_tag) as peer_median
    from query_cost_entries
    where rows_produced > 0
)
where round(deviation_sigma, 9) > 3
