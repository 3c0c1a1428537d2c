select case when sales_agent != '' then sha256(lower($strip(sales_agent))) end as sales_agent_hash,
       case when manager != '' then sha256(lower($strip(manager))) end as manager_hash, regional_office
from crm_sales_teams
