-- Product id and colour code parsed from each stock watch URL.
with w as (
    select watch_id, url, nullif(regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]+)\.html$', 1), '') as product_id
    from watches where kind = 'stock'
),
q as (select watch_id, product_id, regexp_extract(url, '\?([^#]*)', 1) as query from w)
select watch_id, product_id,
       case when product_id is not null then
           (select split_part(p, '=', 2) from (select unnest(string_split(query, '&')) as p)
            where split_part(p, '=', 1) = 'dwvar_' || product_id || '_color' and p like '%=%' limit 1)
       end as color_code
from q
