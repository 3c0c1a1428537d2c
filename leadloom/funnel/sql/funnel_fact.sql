select * rename (current_deal_stage as deal_stage),
       case when is_mid_funnel_stalled then 'stalled_mid_funnel'
            when current_deal_stage = 'Lost' and coalesce(close_value, 0) = 0 then 'closed_lost_no_value'
            when current_deal_stage = 'Lost' then 'closed_lost_with_value'
            else 'healthy_or_won' end as leakage_reason,
       case when current_stage_age_days is null then 'not_applicable'
            when current_stage_age_days < 5 then '0_to_4_days'
            when current_stage_age_days < 10 then '5_to_9_days'
            when current_stage_age_days < 20 then '10_to_19_days'
            else '20_plus_days' end as stage_age_bucket,
       leakage_reason in ('stalled_mid_funnel', 'closed_lost_no_value') as is_leakage_point
from funnel_velocity
