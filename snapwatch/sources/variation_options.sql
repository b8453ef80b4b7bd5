-- Options of every 'size' variation attribute with their selectable flag.
with feeds as (
    select * from (
        select distinct watch_id, poll_ts, seq, case when json_valid(body) then body end as body from captures
        where source = 'stock_variation' and status = 200)
    where json_type(body) = 'OBJECT'
),
attrs as (
    select watch_id, poll_ts, seq, body,
           unnest(range(coalesce(json_array_length(body, '$.product.variationAttributes'), 0)::bigint)) as attr_pos
    from feeds where json_type(body, '$.product.variationAttributes') = 'ARRAY'
),
sized as (
    select *, '$.product.variationAttributes[' || attr_pos || '].values' as vpath from attrs
    where json_extract_string(body, '$.product.variationAttributes[' || attr_pos || '].attributeId') = 'size'
),
vals as (
    select *, unnest(range(coalesce(json_array_length(body, vpath), 0)::bigint)) as val_pos from sized
)
select watch_id, poll_ts, seq, attr_pos::int as attr_pos, val_pos::int as val_pos,
       coalesce(json_extract_string(body, vpath || '[' || val_pos || '].displayValue'), '') as size,
       coalesce(try_cast(json_extract(body, vpath || '[' || val_pos || '].selectable') as boolean), false) as selectable
from vals
