with replies as (
    -- DuckDB lets trailing commas, NaN and infinities pass, which JSON does not.
    select request_id, try(json(written)) as reply
    from (select *, coalesce(nullif(reply_text, ''), '{}') as written from prompt_model_replies)
    where call_status = 'ok' and json_type(try(json(written))) = 'OBJECT'
      and not regexp_matches(regexp_replace(written, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
), fields as (
    select request_id, field.key, arg_max(field.value, field.id) as value
    from replies, json_each(reply) as field
    group by all
), texts as (
    select request_id, key, $strip(written) as text
    from (select *, value ->> '$' as written from fields where json_type(value) = 'VARCHAR')
), chosen as (
    select request_id, text as template from texts
    where key = 'template_key' and text in ('Executive Monthly Overview', 'Public Sector Monthly Overview',
        'Sales Team Performance', 'Leakage Reason Analysis', 'Pipeline Velocity')
), named as (
    select request_id, list(item ->> '$' order by place) as known
    from (select request_id, unnest(items) as item, generate_subscripts(items, 1) as place
          from (select request_id, value -> '$[*]' as items from fields where key = 'offices'))
    where json_type(item) = 'VARCHAR' and (item ->> '$') in (select nullif(regional_office, '') from crm_sales_teams)
    group by all
)
select request_id, if(reply is null, template_key, coalesce(template, 'Executive Monthly Overview')) as template_key,
       if(reply is null, offices, coalesce(known, [])) as offices,
       if(reply is null, 'heuristic', 'llm') as routing_mode,
       if(reply is null, 'Resolved using deterministic fallback keyword routing.',
          coalesce(nullif(text, ''), 'LLM intent routing completed.')) as explanation
from prompt_routing
left join replies using (request_id)
left join chosen using (request_id)
left join named using (request_id)
left join (select * from texts where key = 'explanation') using (request_id)
