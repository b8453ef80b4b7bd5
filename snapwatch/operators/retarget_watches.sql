-- Dates after 2026-03-01 and phrases that watches look for once all unread commands are applied.
with msgs as (select distinct * from commands),
w as (
    select m.owner_id, m.update_id, string_split(m.text, '/') as parts, string_split(m.text, '/')[1] as verb, len(string_split(m.text, '/')) as n
    from msgs m left join offsets o on m.owner_id = o.owner_id
    where m.text is not null and (o.last_id is null or m.update_id > o.last_id)
),
assignments as (
    select owner_id, update_id, 'ememdt' as key, parts[2] as value, verb from w where verb = 'updememdt' and n = 2
    union all select owner_id, update_id, 'emejoindt', parts[2], verb from w where verb = 'updemejoindt' and n = 2
    union all select owner_id, update_id, lower(parts[2]), parts[3], verb from w where verb = 'upd' and n = 3
    union all select owner_id, update_id, 'megat', parts[2], verb from w where verb in ('upda', 'updmega') and n = 3
    union all select owner_id, update_id, k.key, parts[3], verb from w, (values ('megatdt'), ('mxdt')) k(key) where verb in ('upda', 'updmega') and n = 3
    union all select owner_id, update_id, 'cgvmxdt', parts[3], verb from w where verb = 'upda' and n = 3
),
saved as (select owner_id, lower(key) as key, any_value(value) as value from params group by owner_id, lower(key)),
accepted as (
    select * from assignments a
    where verb <> 'upd' or exists (select 1 from saved s where s.owner_id = a.owner_id and s.key = a.key)
       or exists (select 1 from assignments i where i.verb <> 'upd' and i.owner_id = a.owner_id and i.key = a.key and i.update_id < a.update_id)
),
current_values as (
    select owner_id, key, arg_max(value, update_id) as value
    from (select owner_id, key, value, -1 as update_id from saved union all select owner_id, key, value, update_id from accepted)
    group by owner_id, key
),
kinds(kind, key) as (values ('board', 'emejoindt'), ('slots', 'ememdt'), ('screens_a', 'cgvmxdt'), ('screens_b', 'mxdt'), ('title', 'megatdt')),
written as (
    select owner_id, kind, unnest(case when kinds.key <> 'ememdt' then [value] when value[1] <> ',' then string_split(value, ',') end) as value
    from current_values join kinds on current_values.key = kinds.key
),
dates as (
    select distinct owner_id, kind, try_strptime(value, '%Y%m%d')::date as watch_date from written where regexp_full_match(value, '[0-9]{8}')
)
select w.watch_id, w.owner_id, w.kind, d.watch_date, p.value as phrase
from watches w join dates d on w.owner_id = d.owner_id and w.kind = d.kind
left join current_values p on w.kind = 'title' and p.owner_id = w.owner_id and p.key = 'megat'
where d.watch_date > date '2026-03-01' and (w.kind <> 'title' or p.value is not null)
union all
select watch_id, owner_id, kind, null, null from watches where kind = 'stock'
