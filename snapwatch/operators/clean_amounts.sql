-- Amount of each distinct set_used edit: leading decimal integer of the typed text, else 0.
select distinct owner_id, seq, card_id, coalesce(try_cast(nullif(regexp_extract(raw_value, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1), '') as bigint), 0) as amount
from card_events where op = 'set_used'
