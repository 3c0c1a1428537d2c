select query_id,
       (len(string_split(lower(query_text), 'inner join')) - 1)::int as inner_joins,
       (len(string_split(lower(query_text), 'left join')) - 1)::int as left_joins,
       (len(string_split(lower(query_text), 'right join')) - 1)::int as right_joins,
       (len(string_split(lower(query_text), 'full join')) - 1)::int as full_joins,
       (len(string_split(lower(query_text), 'cross join')) - 1)::int as cross_joins,
       inner_joins + left_joins + right_joins + full_joins + cross_joins as join_count
from query_history
where query_text is not null
