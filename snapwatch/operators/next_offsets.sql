-- New saved offset per owner: the greater of the saved offset and the newest message id.
with newest as (select owner_id, max(update_id) as newest from commands group by owner_id)
select coalesce(o.owner_id, n.owner_id) as owner_id,
       greatest(coalesce(o.last_id, n.newest), coalesce(n.newest, o.last_id)) as last_id
from offsets o full outer join newest n on o.owner_id = n.owner_id
