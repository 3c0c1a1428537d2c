select *, (engaged_at::date - lead_created_at::date)::int as lead_to_engage_days,
       (closed_at::date - engaged_at::date)::int as engage_to_close_days,
       lead_to_engage_days + engage_to_close_days as total_cycle_days,
       if(is_open, date '2026-06-16' - engaged_at::date, null)::int as current_stage_age_days,
       coalesce(current_stage_age_days > 10, false) as is_mid_funnel_stalled,
       coalesce(not is_open and engage_to_close_days > 30, false) as was_slow_closed
from (
    select lead_id, opportunity_id, account, sales_agent, manager, regional_office, sector, office_location,
           product, product_series, utm_source, utm_campaign, match_strategy, match_confidence,
           match_confidence_band, deal_stage as current_deal_stage, close_value,
           coalesce(is_open, false) as is_open,
           min(event_ts) filter (stage_order = 1) as lead_created_at,
           min(event_ts) filter (stage_order = 2) as engaged_at,
           min(event_ts) filter (stage_order = 3) as closed_at
    from funnel_stage_events
    group by all
)
