-- The _csrf meta token of each slot reservation page (seq 0), or null.
with pages as (select distinct watch_id, poll_ts, scope, status, body from captures where source = 'slots' and seq = 0)
select watch_id, poll_ts, scope,
       case when status = 200 then
           nullif(regexp_extract(body, '(?i)<meta\s[^>]*?name\s*=\s*["'']_csrf["''][^>]*?content\s*=\s*["'']([^"'']*)["'']', 1), '')
       end as token
from pages
