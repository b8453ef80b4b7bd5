-- Card state of each valid saved tracker document: one row per owner and card entry.
with state as (
    select owner_id, e.key as card_id,
           coalesce(try_cast(e.value ->> '$.used' as bigint), 0) as used,
           coalesce(cast(e.value -> '$.offIds' as varchar[]), []::varchar[]) as off_ids
    from (select owner_id, unnest(map_entries(cast(doc::json as map(varchar, json)))) as e
          from card_saves
          where doc is not null and json_valid(doc) and json_type(doc) = 'OBJECT')
)
select owner_id, card_id, used, off_ids from state
