with exports as (
    select * from crm_opportunity_extracts where extract_date < '2026-06-16'
    union all by name
    select *, date '2026-06-16' as extract_date from crm_opportunities
),
calendar as (
    select extract_date, lead(extract_date) over (order by extract_date) as next_date
    from (select extract_date from exports union select date '2026-06-16')
),
cleaned as (
    select opportunity_id, extract_date, next_date, sales_agent, replace(product, 'GTXPro', 'GTX Pro') as product,
           nullif(trim(account, ' '), '') as account, deal_stage, $date(engage_date) as engage_date,
           $date(close_date) as close_date, $number(close_value) as close_value
    from exports join calendar using (extract_date)
),
marked as (
    select *, (extract_date, deal_stage, close_date, close_value, sales_agent, account) is distinct from
              lag((next_date, deal_stage, close_date, close_value, sales_agent, account))
                  over (partition by opportunity_id order by extract_date) as opens
    from cleaned
),
versions as (
    select *, first(next_date) over (partition by opportunity_id, version order by extract_date desc) as valid_to
    from (select *, count_if(opens) over (partition by opportunity_id order by extract_date) as version from marked)
)
select opportunity_id, extract_date as valid_from, valid_to, sales_agent, manager, regional_office, product,
       series as product_series, account, sector, office_location, deal_stage,
       least(coalesce(list_position(['Prospecting', 'Engaging', 'Won', 'Lost'], deal_stage), 0), 3) as deal_stage_rank,
       engage_date, close_date, close_value, deal_stage_rank < 3 as is_open, (close_date - engage_date)::int as cycle_days
from versions
left join staged_accounts using (account)
left join crm_products using (product)
left join crm_sales_teams using (sales_agent)
where opens
