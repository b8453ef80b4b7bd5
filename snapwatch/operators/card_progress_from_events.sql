-- Target attainment per card after replaying every tracker edit from an empty state.
with events as (select distinct * from card_events),
resets as (select owner_id, max(seq) as reset_seq from events where op = 'reset' group by owner_id),
since as (
    select e.owner_id, e.seq, e.op, e.card_id, e.payment_id, e.raw_value
    from events e left join resets r on e.owner_id = r.owner_id
    where (r.reset_seq is null or e.seq > r.reset_seq) and e.op <> 'reset'
),
spend as (
    select owner_id, card_id, arg_max(coalesce(try_cast(nullif(regexp_extract(raw_value, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') as bigint), 0), seq) as used, max(seq) as last_seq
    from since where op = 'set_used' group by owner_id, card_id
),
toggles as (
    select owner_id, card_id, payment_id, count(*) as n_toggles
    from since where op = 'toggle' group by owner_id, card_id, payment_id
    having count(*) % 2 = 1
),
off as (select owner_id, card_id, list_sort(list_distinct(list(payment_id))) as off_ids from toggles group by owner_id, card_id),
known as (select distinct owner_id, card_id from cards),
state as (
    select k.owner_id, k.card_id, coalesce(s.used, 0) as used, coalesce(o.off_ids, []::varchar[]) as off_ids
    from known k
    left join spend s on k.owner_id = s.owner_id and k.card_id = s.card_id
    left join off o on k.owner_id = o.owner_id and k.card_id = o.card_id
    where s.card_id is not null or o.card_id is not null
),
flagged as (
    select p.owner_id, p.card_id, p.payment_id, p.amount,
           not coalesce(list_contains(st.off_ids, p.payment_id), false) as included
    from scheduled p left join state st on p.owner_id = st.owner_id and p.card_id = st.card_id
),
targets as (select owner_id, card_id, any_value(target) as target from cards group by owner_id, card_id),
totals as (
    select t.owner_id, t.card_id, t.target, coalesce(st.used, 0) as used,
           coalesce((select sum(f.amount) from flagged f
                     where f.owner_id = t.owner_id and f.card_id = t.card_id and f.included), 0)::bigint as scheduled
    from targets t left join state st on t.owner_id = st.owner_id and t.card_id = st.card_id
)
select owner_id, card_id, target, used, scheduled, used + scheduled as total,
       greatest(0, target - (used + scheduled)) as remaining,
       case when target <> 0 then least(100.0, (used + scheduled)::double / target::double * 100.0) end as progress,
       greatest(0, target - (used + scheduled)) = 0 and target > 0 as done
from totals
