-- Feed A rows of screens_a watches and feed B rows of screens_b watches of the asked screen kinds.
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
b_rows as (
    select watch_id, poll_ts, body,
           unnest(range(coalesce(json_array_length(body, '$.megaMap.movieFormList'), 0)::bigint)) as pos
    from labelled where source = 'feed_b' and reason = 'ok'
),
showtimes_b as (
    select watch_id, poll_ts, pos::int as pos,
           json_extract_string(body, '$.megaMap.movieFormList[' || pos || '].theabKindCd') as kind,
           json_extract_string(body, '$.megaMap.movieFormList[' || pos || '].playStartTime') as start,
           json_extract_string(body, '$.megaMap.movieFormList[' || pos || '].movieNm') as title
    from b_rows
),
a_rows as (
    select watch_id, poll_ts, body, unnest(range(coalesce(json_array_length(body, '$.data'), 0)::bigint)) as pos
    from labelled where source = 'feed_a' and reason = 'ok' and json_type(body, '$.data') = 'ARRAY'
),
showtimes_a as (
    select watch_id, poll_ts, pos::int as pos, kind, substr(t, 1, 2) || ':' || substr(t, 3) as start from (
        select watch_id, poll_ts, pos,
               json_extract_string(body, '$.data[' || pos || '].tcscnsGradNm') as kind,
               json_extract_string(body, '$.data[' || pos || '].scnsrtTm') as t
        from a_rows) where t is not null and t <> ''
),
premium as (
    select s.watch_id, s.poll_ts, s.pos, s.kind, s.start from showtimes_a s join watches w on s.watch_id = w.watch_id
    where w.kind = 'screens_a' and list_contains(w.kinds, s.kind)
    union all
    select s.watch_id, s.poll_ts, s.pos, s.kind, s.start from showtimes_b s join watches w on s.watch_id = w.watch_id
    where w.kind = 'screens_b' and list_contains(w.kinds, s.kind)
),
title_hits as (
    select s.watch_id, s.poll_ts, s.pos, s.start, s.title from showtimes_b s join watches w on s.watch_id = w.watch_id
    where w.kind = 'title' and (w.phrase = '' or contains(s.title, w.phrase))
)
select * from premium
