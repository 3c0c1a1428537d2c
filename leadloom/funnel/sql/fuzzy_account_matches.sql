select lead_id, company_name, utm_source, utm_campaign, created_at, account, sector, office_location,
       case when l.name = a.name then 'exact_name_match'
            when starts_with(l.name, a.name) then 'lead_prefix_account_match'
            when starts_with(a.name, l.name) then 'account_prefix_lead_match'
            when contains(l.name, a.name) then 'lead_contains_account_match'
            else 'account_contains_lead_match' end as match_type,
       (case when l.name = a.name then 1 when starts_with(l.name, a.name) then 0.92
             when starts_with(a.name, l.name) then 0.9 when contains(l.name, a.name) then 0.82
             else 0.8 end)::double as match_confidence
from (select *, $name(company_name) as name from staged_leads) l
join (select *, $name(account) as name from staged_accounts) a on left(l.name, 1) = left(a.name, 1)
where l.name != '' and (contains(l.name, a.name) or contains(a.name, l.name))
qualify row_number() over (
    partition by lead_id
    order by match_confidence desc, length(a.name) desc, account, created_at, utm_campaign, utm_source, company_name
) = 1
