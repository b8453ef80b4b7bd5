-- Sum and count of included scheduled payments per card, 0 when there are none.
with state as (
    select owner_id, e.key as card_id,
           coalesce(try_cast(e.value ->> '$.used' as bigint), 0) as used,
           coalesce(cast(e.value -> '$.offIds' as varchar[]), []::varchar[]) as off_ids
    from (select owner_id, unnest(map_entries(cast(doc::json as map(varchar, json)))) as e
          from card_saves
          where doc is not null and json_valid(doc) and json_type(doc) = 'OBJECT')
),
flagged as (
    select p.owner_id, p.card_id, p.amount,
           not coalesce(list_contains(st.off_ids, p.payment_id), false) as included
    from scheduled p left join state st on p.owner_id = st.owner_id and p.card_id = st.card_id
),
known as (select distinct owner_id, card_id from cards)
select k.owner_id, k.card_id,
       coalesce(sum(f.amount) filter (where f.included), 0)::bigint as scheduled,
       count(f.amount) filter (where f.included)::bigint as n_included
from known k left join flagged f on k.owner_id = f.owner_id and k.card_id = f.card_id
group by k.owner_id, k.card_id
