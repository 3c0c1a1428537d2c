select opportunity_id, sales_agent, replace(product, 'GTXPro', 'GTX Pro') as product,
       nullif(trim(account, ' '), '') as account, deal_stage, $date(engage_date) as engage_date,
       $date(close_date) as close_date, $number(close_value) as close_value
from crm_opportunities
