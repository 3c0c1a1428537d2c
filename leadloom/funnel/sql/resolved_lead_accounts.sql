select lead_id, company_name, utm_source, utm_campaign, created_at, account, sector, office_location,
       match_type, match_strategy, match_confidence,
       case when match_confidence >= 0.95 then 'high' when match_confidence >= 0.85 then 'medium'
            else 'low' end as match_confidence_band
from (
    select *, 'deterministic' as match_strategy, 1 as preference from exact_account_matches where account is not null
    union all by name
    select *, 'fuzzy' as match_strategy, 2 as preference from fuzzy_account_matches
    union all by name
    select *, 'unmatched' as match_type, 'unmatched' as match_strategy, 0 as match_confidence, 3 as preference
    from staged_leads
)
qualify row_number() over (
    partition by lead_id order by preference, account, created_at, utm_campaign, utm_source, company_name
) = 1
