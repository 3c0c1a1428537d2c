select request_id,
       case when regexp_matches(lower(prompt), 'public sector|government|federal|municipal') then 'Public Sector Monthly Overview'
            when regexp_matches(lower(prompt), 'velocity|stage') then 'Pipeline Velocity'
            when regexp_matches(lower(prompt), 'team|agent|manager') then 'Sales Team Performance'
            when regexp_matches(lower(prompt), 'leak|loss|stalled') then 'Leakage Reason Analysis'
            else 'Executive Monthly Overview' end as template_key,
       coalesce((select list(distinct regional_office order by regional_office) from crm_sales_teams
                 where regional_office != '' and contains(lower(prompt), lower(regional_office))), []) as offices
from prompt_requests
where $strip(prompt) != ''
