-- Latest entered spend per card since the owner's last reset.
with events as (select distinct * from card_events),
resets as (select owner_id, max(seq) as reset_seq from events where op = 'reset' group by owner_id),
since as (
    select e.owner_id, e.seq, e.op, e.card_id, e.payment_id, e.raw_value
    from events e left join resets r on e.owner_id = r.owner_id
    where (r.reset_seq is null or e.seq > r.reset_seq) and e.op <> 'reset'
)
select owner_id, card_id, arg_max(coalesce(try_cast(nullif(regexp_extract(raw_value, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') as bigint), 0), seq) as used, max(seq) as last_seq
from since where op = 'set_used' group by owner_id, card_id
