-- Verdict of each stock poll from its highest-ranked usable response, or a failed poll.
with pages as (select distinct watch_id, poll_ts, source, seq, body from captures
               where source in ('stock_proxy', 'stock_direct') and status = 200),
scripts as (
    select watch_id, poll_ts, source, seq,
           regexp_extract_all(body, '(?s)<script type="application/ld\+json">(.*?)</script>', 1) as blocks
    from pages
),
numbered as (
    select watch_id, poll_ts, source, seq, unnest(blocks) as block, unnest(range(len(blocks))) as block_pos
    from scripts
),
groups as (
    select * from (
        select watch_id, poll_ts, source, seq, block_pos, block,
               case when json_valid(block) then block end as j
        from numbered)
    where json_type(j) = 'OBJECT' and (j ->> '$."@type"') = 'ProductGroup'
),
variants as (
    select *, unnest(range(coalesce(json_array_length(j, '$.hasVariant'), 0)::bigint)) as var_pos
    from groups where json_type(j, '$.hasVariant') = 'ARRAY'
),
cols as (
    select watch_id, poll_ts, source, seq, block_pos, var_pos,
           coalesce(json_extract_string(block, '$.hasVariant[' || var_pos || '].color'), '') as color,
           coalesce(json_extract_string(block, '$.hasVariant[' || var_pos || '].size'), '') as size,
           coalesce(json_extract_string(block, '$.hasVariant[' || var_pos || '].offers.availability'), '') as availability
    from variants
),
variant_rows as (
    select watch_id, poll_ts, source, seq, block_pos::int as block_pos, var_pos::int as var_pos,
           color, size, availability = 'http://schema.org/InStock' as in_stock
    from cols
),
stock_watches as (select watch_id, color as w_color, size as w_size from watches where kind = 'stock'),
matched as (
    select v.watch_id, v.poll_ts, v.source, v.seq, v.block_pos, v.var_pos, v.in_stock
    from variant_rows v join stock_watches w on v.watch_id = w.watch_id
    where lower(v.color) = lower(w.w_color) and upper(v.size) = upper(w.w_size)
),
feeds as (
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
),
options as (
select watch_id, poll_ts, seq, attr_pos::int as attr_pos, val_pos::int as val_pos,
       coalesce(json_extract_string(body, vpath || '[' || val_pos || '].displayValue'), '') as size,
       coalesce(try_cast(json_extract(body, vpath || '[' || val_pos || '].selectable') as boolean), false) as selectable
from vals
),
responses as (
    select distinct c.watch_id, c.poll_ts, c.source, c.seq from captures c
    join stock_watches w on c.watch_id = w.watch_id
    where c.source like 'stock_%' and c.status = 200
),
page_pick as (
    select watch_id, poll_ts, source, seq,
           arg_min(in_stock, case when source = 'stock_proxy' then block_pos * 1000000 + var_pos
                                  else -block_pos * 1000000 + var_pos end) as v
    from matched group by watch_id, poll_ts, source, seq
),
option_pick as (
    select o.watch_id, o.poll_ts, 'stock_variation' as source, o.seq,
           arg_min(o.selectable, -o.attr_pos * 1000000 + o.val_pos) as v
    from options o join stock_watches w on o.watch_id = w.watch_id
    where upper(o.size) = upper(w.w_size)
    group by o.watch_id, o.poll_ts, o.seq
),
found as (select * from page_pick union all select * from option_pick),
verdicts as (
    select r.watch_id, r.poll_ts, r.source, r.seq, f.v is not null as matched, coalesce(f.v, false) as in_stock
    from responses r left join found f
      on r.watch_id = f.watch_id and r.poll_ts = f.poll_ts and r.source = f.source and r.seq = f.seq
),
ranked as (
    select *, case when source = 'stock_proxy' then 1
                   when source = 'stock_variation' and matched then 2
                   when source = 'stock_direct' then 3 end as rnk
    from verdicts
),
top as (
    select watch_id, poll_ts, source, seq, in_stock from (
        select *, row_number() over (partition by watch_id, poll_ts order by rnk, seq) as rn
        from ranked where rnk is not null) where rn = 1
),
polls as (
    select distinct c.watch_id, c.poll_ts from captures c join stock_watches w on c.watch_id = w.watch_id
    where c.source like 'stock_%'
)
select p.watch_id, p.poll_ts, t.source is not null as ok, t.source, t.seq, t.in_stock
from polls p left join top t on p.watch_id = t.watch_id and p.poll_ts = t.poll_ts
