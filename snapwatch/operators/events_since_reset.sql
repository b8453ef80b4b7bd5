-- Distinct tracker edits after each owner's latest reset.
with events as (select distinct * from card_events),
resets as (select owner_id, max(seq) as reset_seq from events where op = 'reset' group by owner_id),
since as (
    select e.owner_id, e.seq, e.op, e.card_id, e.payment_id, e.raw_value
    from events e left join resets r on e.owner_id = r.owner_id
    where (r.reset_seq is null or e.seq > r.reset_seq) and e.op <> 'reset'
)
select * from since
