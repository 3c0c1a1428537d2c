select dataset_name, column_name, count(*) as row_count, count(value) as non_null_values,
       count(distinct value) as distinct_values
from (
    select 'accounts', * from (select columns(*)::varchar from crm_accounts)
        unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'products', * from (select columns(*)::varchar from crm_products)
        unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'opportunities', * from (select columns(*)::varchar from (select *, 'USD' as currency_iso from crm_opportunities))
        unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'marketing_leads', * from (select columns(*)::varchar from staged_leads)
        unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'sales_teams_sanitized', * from (select columns(*)::varchar from pseudonymized_sales_teams)
        unpivot include nulls (value for column_name in (columns(*)))
) cells(dataset_name, column_name, value)
group by 1, 2
