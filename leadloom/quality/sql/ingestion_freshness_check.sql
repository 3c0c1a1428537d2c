select source_name, source_name in ('crm_opportunities', 'marketing_leads') as is_required,
       max(loaded_at) filter (status = 'success') as last_success_at,
       date_diff('microsecond', last_success_at, timestamp '2026-06-16') / 3.6e9 as age_hours,
       case when age_hours <= 2 then 'fresh' when age_hours > 2 then 'stale' else 'missing' end as verdict
from ingestion_audit
full join (values ('crm_opportunities'), ('marketing_leads')) required(source_name) using (source_name)
group by 1, 2
