select lead_id, company_name, utm_source, utm_campaign, created_at, account, sector, office_location,
       if(account is null, 'unmatched', 'exact_name_match') as match_type,
       if(account is null, 0, 1)::double as match_confidence
from staged_leads
left join staged_accounts on nullif($name(company_name), '') = $name(account)
