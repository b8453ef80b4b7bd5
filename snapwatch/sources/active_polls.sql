-- Polls taken from 07:00 to 21:59 local time, with their count of distinct responses.
with distinct_captures as (select distinct watch_id, poll_ts, scope, source, seq from captures)
select watch_id, poll_ts, scope, count(*) as n_captures
from distinct_captures where hour(poll_ts) between 7 and 21
group by watch_id, poll_ts, scope
