-- One six-key summary per owner with an accepted write among the unread messages.
with msgs as (select distinct * from commands),
unread as (
    select m.owner_id, m.update_id, m.text, string_split(m.text, '/') as parts
    from msgs m left join offsets o on m.owner_id = o.owner_id
    where m.text is not null and (o.last_id is null or m.update_id > o.last_id)
),
w as (select owner_id, update_id, parts[1] as verb, len(parts) as n, parts from unread),
assignments as (
    select owner_id, update_id, 0 as ord, 'ememdt' as key, parts[2] as value, verb, null as typed_key from w where verb = 'updememdt' and n = 2
    union all
    select owner_id, update_id, 0, 'emejoindt', parts[2], verb, null from w where verb = 'updemejoindt' and n = 2
    union all
    select owner_id, update_id, 0, lower(parts[2]), parts[3], verb, parts[2] from w where verb = 'upd' and n = 3
    union all
    select owner_id, update_id, 0, 'megat', parts[2], verb, null from w where verb in ('upda', 'updmega') and n = 3
    union all
    select owner_id, update_id, 1, 'megatdt', parts[3], verb, null from w where verb in ('upda', 'updmega') and n = 3
    union all
    select owner_id, update_id, 2, 'mxdt', parts[3], verb, null from w where verb in ('upda', 'updmega') and n = 3
    union all
    select owner_id, update_id, 3, 'cgvmxdt', parts[3], verb, null from w where verb = 'upda' and n = 3
),
saved as (select owner_id, lower(key) as key, any_value(value) as value from params group by owner_id, lower(key)),
introduced as (select owner_id, key, min(update_id) as first_id from assignments where verb <> 'upd' group by owner_id, key),
judged as (
    select a.*,
           a.verb <> 'upd'
           or exists (select 1 from saved s where s.owner_id = a.owner_id and s.key = a.key)
           or exists (select 1 from introduced i where i.owner_id = a.owner_id and i.key = a.key
                      and i.first_id < a.update_id) as accepted
    from assignments a
),
candidates as (
    select owner_id, key, value, -1 as update_id, -1 as ord from saved
    union all
    select owner_id, key, value, update_id, ord from judged where accepted
),
current as (
    select owner_id, key, value from (
        select *, row_number() over (partition by owner_id, key order by update_id desc, ord desc) as rn
        from candidates) where rn = 1
),
keys(k, i) as (values ('megat', 1), ('megatdt', 2), ('mxdt', 3), ('cgvmxdt', 4), ('ememdt', 5), ('emejoindt', 6)),
owners as (select distinct owner_id from judged where accepted)
select o.owner_id,
       string_agg(k.k || ':' || coalesce(c.value, ''), chr(10) || chr(13) order by k.i) as summary
from owners o cross join keys k
left join current c on c.owner_id = o.owner_id and c.key = k.k
group by o.owner_id
