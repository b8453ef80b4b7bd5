-- ProductGroup JSON-LD blocks of status-200 shop pages, numbered among all exact script tags.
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
)
select watch_id, poll_ts, source, seq, block_pos::int as block_pos, block from groups
