select table_name, column_name, rule_name, checked_rows, checked_rows - good_rows as failed_rows,
       if(failed_rows = 0, 'passed', 'failed') as status
from (
    select 'crm_accounts', 'account', 'key_present', count(*), count(nullif(account, '')) from crm_accounts
    union all select 'crm_products', 'product', 'key_present', count(*), count(nullif(product, '')) from crm_products
    union all select 'crm_sales_teams', 'sales_agent', 'key_present', count(*), count(nullif(sales_agent, ''))
        from crm_sales_teams
    union all select 'crm_opportunities', 'opportunity_id', 'key_present', count(*), count(nullif(opportunity_id, ''))
        from crm_opportunities
    union all select 'lead_events', 'lead_id', 'key_present', count(*), count(nullif(lead_id, '')) from lead_events
    union all select 'crm_accounts', 'year_established', 'number_casts', count(nullif(year_established, '')),
        count($int(year_established)) from crm_accounts
    union all select 'crm_accounts', 'employees', 'number_casts', count(nullif(employees, '')),
        count($int(employees)) from crm_accounts
    union all select 'crm_accounts', 'revenue', 'number_casts', count(nullif(revenue, '')),
        count($number(revenue)) from crm_accounts
    union all select 'crm_products', 'sales_price', 'number_casts', count(nullif(sales_price, '')),
        count($number(sales_price)) from crm_products
    union all select 'crm_opportunities', 'close_value', 'number_casts', count(nullif(close_value, '')),
        count($number(close_value)) from crm_opportunities
    union all select 'crm_opportunities', 'engage_date', 'date_parses', count(nullif(engage_date, '')),
        count($date(engage_date)) from crm_opportunities
    union all select 'crm_opportunities', 'close_date', 'date_parses', count(nullif(close_date, '')),
        count($date(close_date)) from crm_opportunities
    union all select 'lead_events', 'created_at', 'date_parses', count(nullif(created_at, '')),
        count($moment(created_at)) from lead_events
    union all select 'crm_opportunities', 'deal_stage', 'stage_allowed', count(nullif(deal_stage, '')),
        count(*) filter (deal_stage in ('Prospecting', 'Engaging', 'Won', 'Lost')) from crm_opportunities
) t(table_name, column_name, rule_name, checked_rows, good_rows)
