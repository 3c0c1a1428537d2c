with keys(model_name, column_name, key) as (
    select 'staged_accounts', 'account', list(account) from staged_accounts
    union all select 'staged_opportunities', 'opportunity_id', list(opportunity_id) from staged_opportunities
    union all select 'sales_team_rollup', 'sales_agent', list(sales_agent) from sales_team_rollup
    union all select 'staged_leads', 'lead_id', list(lead_id) from staged_leads
    union all select 'resolved_lead_accounts', 'lead_id', list(lead_id) from resolved_lead_accounts
    union all select 'funnel_fact', 'lead_id', list(lead_id) from funnel_fact
)
select *, if(failures = 0, 'passed', 'failed') as status
from (
    select model_name, column_name, 'not_null', (select count(*) from unnest(key) u(value) where value is null) from keys
    union all select model_name, column_name, 'unique',
        (select count(value) from (select value from unnest(key) u(value) group by 1 having count(*) > 1)) from keys
    union all select 'enriched_opportunities', 'deal_stage', 'not_null', count(*)
        from enriched_opportunities where deal_stage is null
    union all select 'staged_opportunities', 'deal_stage', 'accepted_values', count(distinct deal_stage)
        from staged_opportunities where deal_stage not in ('Prospecting', 'Engaging', 'Won', 'Lost')
    union all select 'funnel_fact', 'deal_stage', 'accepted_values', count(distinct deal_stage)
        from funnel_fact where deal_stage not in ('Prospecting', 'Engaging', 'Won', 'Lost')
    union all select 'staged_opportunities', 'close_value', 'accepted_range', count(*)
        from staged_opportunities where close_value not between 0 and 1000000
    union all select 'sales_team_rollup', 'win_rate', 'accepted_range', count(*)
        from sales_team_rollup where win_rate not between 0 and 1
    union all select 'executive_overview', 'win_rate', 'accepted_range', count(*)
        from executive_overview where win_rate not between 0 and 1
    union all select 'executive_overview', 'leakage_ratio', 'accepted_range', count(*)
        from executive_overview where leakage_ratio not between 0 and 1
    union all select 'staged_opportunities', 'engage_date', 'expression', count(*)
        from staged_opportunities where engage_date is null and deal_stage != 'Prospecting'
) t(model_name, column_name, test_type, failures)
