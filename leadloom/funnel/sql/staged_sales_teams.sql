select sales_agent, manager, regional_office from crm_sales_teams
