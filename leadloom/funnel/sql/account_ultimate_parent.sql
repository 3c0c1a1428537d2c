with recursive links as (
    select a.account, p.account as parent from staged_accounts a left join staged_accounts p on p.account = a.subsidiary_of
),
walk as (
    select account, [account] as trail, parent from links
    union all
    select w.account, list_append(trail, l.account), l.parent
    from walk w join links l on l.account = w.parent
    where not list_contains(trail, w.parent)
)
select *, count(*) over (partition by ultimate_parent) as group_size
from (
    select account, if(parent is null, trail[-1], list_min(trail[list_position(trail, parent):])) as ultimate_parent,
           list_position(trail, ultimate_parent) - 1 as depth, parent is not null as ends_in_loop
    from walk
    where parent is null or list_contains(trail, parent)
)
