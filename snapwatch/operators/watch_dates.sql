-- Readable dates of each owner's slot-date list later than the local date 2026-03-01.
with p as (select owner_id, value, string_split(value, ',') as parts from params where key = 'ememdt'),
e as (
    select owner_id, parts[1] as first, unnest(parts) as d, unnest(range(len(parts))) as pos from p
)
select owner_id, pos::int as pos, try_strptime(d, '%Y%m%d')::date as watch_date
from e
where first <> '' and try_strptime(d, '%Y%m%d') is not null
  and try_strptime(d, '%Y%m%d')::date > date '2026-03-01'
