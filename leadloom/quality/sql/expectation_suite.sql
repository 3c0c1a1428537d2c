select *, 1 - unexpected_count / nullif(evaluated_count, 0) as pass_ratio, unexpected_count = 0 as success
from (
    select 'id_not_null', count(*), count(*), count(*) - count(opportunity_id) from enriched_opportunities
    union all
    select 'close_value_between', count(*), count(close_value), count(*) filter (close_value not between 0 and 1000000)
    from enriched_opportunities
    union all
    select 'close_not_before_engage', count(*), count(cycle_days), count(*) filter (cycle_days < 0) from enriched_opportunities
) t(expectation, element_count, evaluated_count, unexpected_count)
