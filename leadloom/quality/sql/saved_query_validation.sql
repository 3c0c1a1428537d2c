select statement_name, 'ok' as status, found > 0 as has_rows, null::varchar as error_message
from (
    select 'executive_view', count(*) from executive_overview where metric_month >= '2025-06-01'
    union all select 'top_leakage', count(*) from executive_overview where metric_month >= '2025-12-01'
    union all select 'win_rate_by_office', count(*) from executive_overview where metric_month >= '2025-12-01'
    union all select 'prolonged_stage_age', count(*) from executive_overview
        where metric_month >= '2025-12-01' and avg_stage_age_days > 10
) t(statement_name, found)
