select unnest(list_reduce(arrivals, lambda admitted, arrival: if(
           len(admitted) < 10 or admitted[-10].requested_at < arrival[1].requested_at - interval 60 seconds,
           admitted || arrival, admitted)), recursive := true)
from (
    select list([{'request_id': request_id, 'requested_at': requested_at}] order by requested_at, request_id) as arrivals
    from prompt_requests
    where $strip(prompt) != ''
    group by session_id
)
