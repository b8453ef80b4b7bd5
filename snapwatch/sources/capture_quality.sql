-- Distinct responses per watch kind, source, poll day and outcome, with the outcome's share of the day.
with distinct_captures as (
    select distinct watch_id, poll_ts, scope, source, seq, course, status,
           case when json_valid(body) then body end as body, body is null or not json_valid(body) as not_json
    from captures),
labelled as (select *, case
        when status = 401 then 'unauthorized'
        when status is null or status <> 200 then 'http_error'
        when not (source in ('feed_a', 'feed_b', 'stock_variation') or (source = 'slots' and seq > 0)) then 'ok'
        when not_json then 'malformed'
        when source = 'slots' and json_type(body, '$.code') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
             and (body ->> '$.code')::double = 200 then 'ok'
        when source = 'feed_a' and json_type(body, '$.statusCode') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')
             and (body ->> '$.statusCode')::double = 0 then 'ok'
        when source = 'feed_b' and json_type(body, '$.megaMap.movieFormList') = 'ARRAY' then 'ok'
        when source = 'stock_variation' and json_type(body) = 'OBJECT' then 'ok'
        else 'feed_error'
    end as reason from distinct_captures),
counts as (
    select w.kind, l.source, cast(l.poll_ts as date) as poll_date, l.reason, count(*) as responses
    from labelled l join watches w using (watch_id)
    group by all)
select kind, source, poll_date, reason, responses,
       responses / sum(responses) over (partition by kind, source, poll_date) as share
from counts
