-- Tee times of ok slot course feeds with the course name.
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
feeds as (select * from labelled where source = 'slots' and seq between 1 and 3 and reason = 'ok'),
rows as (
    select watch_id, poll_ts, scope, course, body,
           unnest(range(coalesce(json_array_length(body, '$.data'), 0)::bigint)) as pos
    from feeds where json_type(body, '$.data') = 'ARRAY'
)
select r.watch_id, r.poll_ts, r.scope, r.course, c.course_name, r.pos::int as pos,
       coalesce(json_extract_string(r.body, '$.data[' || r.pos || '].rtime'), '') as rtime
from rows r join courses c on r.course = c.course
