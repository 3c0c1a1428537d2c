select lead_id, created_at as lead_created_at, utm_source, utm_campaign, l.account, match_type, match_strategy,
       match_confidence, match_confidence_band, opportunity_id, engage_date, close_date, deal_stage, close_value,
       (engage_date - created_at::date)::int as days_to_engage
from resolved_lead_accounts l
left join staged_opportunities o
       on o.account = l.account and engage_date between created_at::date and created_at::date + 120
qualify row_number() over (partition by lead_id order by engage_date, opportunity_id) = 1
