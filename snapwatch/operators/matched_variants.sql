-- Product variants whose colour (lower case) and size (upper case) equal the stock watch's.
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
)
select * from matched
