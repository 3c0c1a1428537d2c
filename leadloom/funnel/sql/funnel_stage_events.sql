select lead_id, s.opportunity_id, s.account, sales_agent, manager, regional_office, sector, office_location,
       product, product_series, utm_source, utm_campaign, match_strategy, match_confidence,
       match_confidence_band, s.deal_stage, s.close_value, is_open, stage_order, stage_event, event_ts,
       lag(stage_event) over journey as prev_stage_event, lag(event_ts) over journey as prev_event_ts,
       lead(stage_event) over journey as next_stage_event, lead(event_ts) over journey as next_event_ts,
       (event_ts::date - lag(event_ts::date) over journey)::int as days_since_prev_event,
       (lead(event_ts::date) over journey - event_ts::date)::int as days_to_next_event
from (
    select *, 1 as stage_order, 'lead_created' as stage_event, lead_created_at as event_ts from lead_opportunity_stitch
    union all
    select *, 2, 'opportunity_engaged', engage_date from lead_opportunity_stitch where engage_date is not null
    union all
    select *, 3, 'opportunity_closed', close_date from lead_opportunity_stitch where close_date is not null
) s
left join enriched_opportunities o on o.opportunity_id = s.opportunity_id
window journey as (partition by lead_id order by stage_order)
