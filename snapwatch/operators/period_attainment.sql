-- Target attainment per card and period; an owner's resets cut the edits into periods.
with events as (select distinct * from card_events),
edits as (
    select *, coalesce(sum((op = 'reset')::int) over (partition by owner_id order by seq rows between unbounded preceding and 1 preceding), 0)::bigint as period
    from events
),
owners as (select distinct owner_id from cards),
cuts as (
    select owner_id, period, event_ts as closed_ts from edits where op = 'reset'
    union all
    select o.owner_id, (select count(*) from events e where e.owner_id = o.owner_id and op = 'reset'), null from owners o
),
known as (select owner_id, card_id, any_value(target) as target from cards group by owner_id, card_id),
spend as (
    select owner_id, card_id, period, arg_max(coalesce(try_cast(nullif(regexp_extract(raw_value, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') as bigint), 0), seq) as used
    from edits where op = 'set_used' group by all
),
toggles as (select owner_id, card_id, period, payment_id from edits where op = 'toggle' group by all having count(*) % 2 = 1),
rows_ as (
    select k.owner_id, k.card_id, c.period, c.closed_ts, k.target::decimal(38, 0) as target, coalesce(s.used, 0) as used,
           coalesce((select sum(p.amount::decimal(38, 0)) from scheduled p
                     where p.owner_id = k.owner_id and p.card_id = k.card_id
                       and not exists (select 1 from toggles t where t.owner_id = k.owner_id and t.card_id = k.card_id
                                       and t.period = c.period and t.payment_id = p.payment_id)), 0) as scheduled
    from known k join cuts c on c.owner_id = k.owner_id
    left join spend s on s.owner_id = k.owner_id and s.card_id = k.card_id and s.period = c.period
)
select owner_id, card_id, period, closed_ts, used, scheduled, greatest(0, target - used - scheduled) as remaining,
       case when target <> 0 then least(100.0, (used + scheduled)::double / target::double * 100.0) end as progress,
       target - used - scheduled <= 0 and target > 0 as done
from rows_
