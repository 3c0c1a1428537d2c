select sales_agent, manager, regional_office, count(*) as opportunities_total,
       count(*) filter (deal_stage = 'Won') as opportunities_won,
       count(*) filter (deal_stage = 'Lost') as opportunities_lost,
       count(*) filter (deal_stage not in ('Won', 'Lost')) as opportunities_open,
       opportunities_won / opportunities_total as win_rate,
       avg(close_value) as avg_close_value, max(close_value) as max_close_value
from enriched_opportunities
group by 1, 2, 3
