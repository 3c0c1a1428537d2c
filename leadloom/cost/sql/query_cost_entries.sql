select query_id, coalesce(nullif($strip(h.query_tag), ''), 'un-tagged') as query_tag,
       coalesce(nullif($strip(warehouse_name), ''), 'unknown') as warehouse_name,
       coalesce(nullif(user_name, ''), 'unknown') as user_name, environment,
       case when contains(lower(model_path), 'staging') or contains(lower(h.query_tag), 'stg_') then 'staging'
            when contains(lower(model_path), 'intermediate') or contains(lower(h.query_tag), 'int_') then 'intermediate'
            when contains(lower(model_path), 'marts') or regexp_matches(lower(h.query_tag), 'fct_|dim_') then 'marts'
            when regexp_matches(lower(model_path), 'utils|macro') then 'utils'
            else 'unknown' end as transformation_layer,
       start_time, greatest(total_elapsed_time, 0) / 1000 as elapsed_seconds,
       greatest(bytes_scanned, 0) as bytes_scanned, rows_produced,
       greatest(if(isfinite(credits_used_compute), credits_used_compute, 0)
                + if(isfinite(credits_used_cloud_services), credits_used_cloud_services, 0), 0) as credits_used
from query_history h
where query_text is not null
