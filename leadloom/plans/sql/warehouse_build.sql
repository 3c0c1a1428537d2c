select * from (
    select 'staged_accounts', 'staging', count(*) from staged_accounts
    union all select 'staged_products', 'staging', count(*) from staged_products
    union all select 'staged_sales_teams', 'staging', count(*) from staged_sales_teams
    union all select 'staged_opportunities', 'staging', count(*) from staged_opportunities
    union all select 'staged_leads', 'staging', count(*) from staged_leads
    union all select 'enriched_opportunities', 'intermediate', count(*) from enriched_opportunities
    union all select 'exact_account_matches', 'intermediate', count(*) from exact_account_matches
    union all select 'resolved_lead_accounts', 'intermediate', count(*) from resolved_lead_accounts
    union all select 'fuzzy_account_matches', 'intermediate', count(*) from fuzzy_account_matches
    union all select 'lead_opportunity_stitch', 'intermediate', count(*) from lead_opportunity_stitch
    union all select 'funnel_stage_events', 'intermediate', count(*) from funnel_stage_events
    union all select 'funnel_velocity', 'intermediate', count(*) from funnel_velocity
    union all select 'funnel_fact', 'marts', count(*) from funnel_fact
    union all select 'sales_team_rollup', 'marts', count(*) from sales_team_rollup
    union all select 'metric_contract_report', 'marts', count(*) from metric_contract_report
    union all select 'executive_overview', 'marts', count(*) from executive_overview
    union all select 'public_sector_overview', 'marts', count(*) from public_sector_overview
) t(model_name, layer, row_count)
