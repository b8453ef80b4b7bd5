-- Key and value writes of the unread messages by the fixed verb rules.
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
)
select owner_id, update_id, ord, key, value, verb from assignments
