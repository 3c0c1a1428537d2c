select 'close_before_engage' as rule_name, opportunity_id as record_key from enriched_opportunities where cycle_days < 0
union select 'deal_value_bounds', opportunity_id from enriched_opportunities where close_value not between 0 and 1000000
union select 'terminal_without_close_date', opportunity_id from enriched_opportunities where not is_open and close_date is null
union select 'negative_velocity', lead_id from funnel_velocity
      where least(lead_to_engage_days, engage_to_close_days, total_cycle_days) < 0
union select 'negative_days_to_engage', lead_id from lead_opportunity_stitch where days_to_engage < 0
