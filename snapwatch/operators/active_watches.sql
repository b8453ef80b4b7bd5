-- Watches still to poll on the local date 2026-03-01: dated strictly after it, stock always.
select watch_id, owner_id, kind,
       case when kind = 'stock' then null else datediff('day', date '2026-03-01', target_date) end::int as days_left
from watches
where kind = 'stock' or target_date > date '2026-03-01'
