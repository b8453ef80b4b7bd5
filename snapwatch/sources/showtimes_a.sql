-- Feed A showtimes with a start time, as screen kind and HH:mm label.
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
rows as (
    select watch_id, poll_ts, body, unnest(range(coalesce(json_array_length(body, '$.data'), 0)::bigint)) as pos
    from labelled where source = 'feed_a' and reason = 'ok' and json_type(body, '$.data') = 'ARRAY'
),
cols as (
    select watch_id, poll_ts, pos,
           json_extract_string(body, '$.data[' || pos || '].tcscnsGradNm') as kind,
           json_extract_string(body, '$.data[' || pos || '].scnsrtTm') as t
    from rows
)
select watch_id, poll_ts, pos::int as pos, kind, substr(t, 1, 2) || ':' || substr(t, 3) as start
from cols where t is not null and t <> ''
