-- Target attainment per card from the saved tracker documents.
with state as (
    select owner_id, e.key as card_id,
           coalesce(try_cast(e.value ->> '$.used' as bigint), 0) as used,
           coalesce(cast(e.value -> '$.offIds' as varchar[]), []::varchar[]) as off_ids
    from (select owner_id, unnest(map_entries(cast(doc::json as map(varchar, json)))) as e
          from card_saves
          where doc is not null and json_valid(doc) and json_type(doc) = 'OBJECT')
),
flagged as (
    select p.owner_id, p.card_id, p.payment_id, p.amount,
           not coalesce(list_contains(st.off_ids, p.payment_id), false) as included
    from scheduled p left join state st on p.owner_id = st.owner_id and p.card_id = st.card_id
),
targets as (select owner_id, card_id, any_value(target) as target from cards group by owner_id, card_id),
totals as (
    select t.owner_id, t.card_id, t.target, coalesce(st.used, 0) as used,
           coalesce((select sum(f.amount) from flagged f
                     where f.owner_id = t.owner_id and f.card_id = t.card_id and f.included), 0)::bigint as scheduled
    from targets t left join state st on t.owner_id = st.owner_id and t.card_id = st.card_id
)
select owner_id, card_id, target, used, scheduled, used + scheduled as total,
       greatest(0, target - (used + scheduled)) as remaining,
       case when target <> 0 then least(100.0, (used + scheduled)::double / target::double * 100.0) end as progress,
       greatest(0, target - (used + scheduled)) = 0 and target > 0 as done
from totals
