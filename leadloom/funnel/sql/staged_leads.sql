select * from (
    select lead_id,
           coalesce(nullif(company_name, ''),
                    case when contains(email, '@')
                         then nullif(split_part(substr(email, strpos(email, '@') + 1), '.', 1), '') end) as company_name,
           case when email != '' then sha256(lower($strip(email))) end as email_hash,
           utm_source, utm_campaign, country, $moment(e.created_at) as created_at, ingested_at
    from lead_events e
)
where lead_id != '' and created_at is not null
