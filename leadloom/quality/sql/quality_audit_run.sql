select 'int_opportunity_enriched_' || case expectation when 'id_not_null' then 'opportunity_id_not_null'
                                           when 'close_value_between' then 'close_value_between_0_and_1m'
                                           else 'close_after_engage' end as check_name,
       timestamp '2026-06-16' as checked_at, unexpected_count as failed_rows, if(success, 'passed', 'failed') as status
from expectation_suite
