with points (template_key, regional_office, chart_label, chart_value, metric_month) as (
    select 'Executive Monthly Overview', regional_office, metric_month::varchar, win_rate, metric_month from executive_overview
    union all
    select 'Public Sector Monthly Overview', regional_office, metric_month::varchar, win_rate, metric_month from public_sector_overview
    union all
    select 'Sales Team Performance', regional_office, sales_agent, win_rate, null from sales_team_rollup
    union all
    select 'Leakage Reason Analysis', regional_office, leakage_reason, leakage_events, null from leakage_by_reason
    union all
    select 'Pipeline Velocity', regional_office, stage_age_bucket, opportunities, null from stage_velocity_by_office
)
select request_id, routed.template_key, routing_mode,
       count(points.template_key) over (partition by request_id) as result_rows,
       regional_office, chart_label, chart_value
from admitted_prompts
join prompt_requests using (request_id, requested_at)
join prompt_model_routing routed using (request_id)
left join points on points.template_key = routed.template_key
    and (offices = [] or list_contains(offices, regional_office))
    and (metric_month is null or if(date_start is null or date_end is null,
        metric_month between requested_at::date - 90 and requested_at::date,
        metric_month between date_start and date_end))
