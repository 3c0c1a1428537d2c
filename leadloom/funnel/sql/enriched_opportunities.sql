select opportunity_id, o.sales_agent, manager, regional_office, o.product, series as product_series,
       $number(p.sales_price) as sales_price, o.account, sector, office_location, employees, deal_stage,
       case deal_stage when 'Prospecting' then 1 when 'Engaging' then 2 when 'Won' then 3 when 'Lost' then 3
            else 0 end as deal_stage_rank,
       engage_date, close_date, close_value, coalesce(deal_stage not in ('Won', 'Lost'), true) as is_open,
       (close_date - engage_date)::int as cycle_days
from staged_opportunities o
left join staged_accounts a on a.account = o.account
left join crm_products p on p.product = o.product
left join crm_sales_teams t on t.sales_agent = o.sales_agent
