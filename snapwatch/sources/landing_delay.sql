-- Per source and poll day: responses, mean and longest landing delay in seconds, and how many landed
-- only after the same watch had polled again.
with responses as (
    select distinct on (watch_id, poll_ts, scope, source, seq) watch_id, poll_ts, scope, source, seq, landed_ts
    from captures),
polls as (
    select watch_id, poll_ts, lead(poll_ts) over (partition by watch_id order by poll_ts) as next_poll_ts
    from (select distinct watch_id, poll_ts from responses))
select r.source, cast(r.poll_ts as date) as poll_date, count(*) as responses,
       avg(epoch_us(r.landed_ts) - epoch_us(r.poll_ts)) / 1e6 as avg_delay_s,
       max(epoch_us(r.landed_ts) - epoch_us(r.poll_ts)) / 1e6 as max_delay_s,
       sum(case when r.landed_ts > p.next_poll_ts then 1 else 0 end) as landed_after_next_poll
from responses r join polls p using (watch_id, poll_ts)
group by all
