select * exclude (leakage_points)
from executive_overview
where regional_office in ('Orvane', 'Élsmark', 'Port Sarrow', 'Unknown')
  and metric_month between date '2026-03-18' and date '2026-06-16'
order by metric_month, regional_office
limit 5000
