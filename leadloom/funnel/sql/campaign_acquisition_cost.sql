select coalesce(utm_campaign, '') as utm_campaign, date_trunc('month', lead_created_at)::date as lead_month,
       count(*) as leads, count(engaged_at) as engaged_leads, engaged_leads / leads as conversion_ratio,
       5000::double as marketing_spend, 5000 / nullif(engaged_leads, 0) as cac_proxy
from funnel_fact
group by 1, 2
