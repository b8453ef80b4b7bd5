-- Each scheduled payment, included unless its card's saved state switched its id off.
with state as (
    select owner_id, e.key as card_id,
           coalesce(try_cast(e.value ->> '$.used' as bigint), 0) as used,
           coalesce(cast(e.value -> '$.offIds' as varchar[]), []::varchar[]) as off_ids
    from (select owner_id, unnest(map_entries(cast(doc::json as map(varchar, json)))) as e
          from card_saves
          where doc is not null and json_valid(doc) and json_type(doc) = 'OBJECT')
)
select p.owner_id, p.card_id, p.payment_id, p.amount,
       not coalesce(list_contains(st.off_ids, p.payment_id), false) as included
from scheduled p left join state st on p.owner_id = st.owner_id and p.card_id = st.card_id
