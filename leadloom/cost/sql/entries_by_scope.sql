select *, unnest(['query_tag', 'warehouse', 'transformation_layer', 'totals']) as scope,
       unnest([query_tag, warehouse_name, transformation_layer, 'all']) as scope_key
from query_cost_entries
