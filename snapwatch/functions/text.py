"""Text, number and date expressions.

All helpers return ``Column`` objects made of JVM built-ins so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday labels, Monday first (Spark's weekday() numbers Monday 0).
WEEKDAY_LABELS = ["월", "화", "수", "목", "금", "토", "일"]

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def py_strip(col: Column) -> Column:
    """Strip Unicode white space at both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(col, _STRIP, "")


def weekday_label(weekday: Column) -> Column:
    """Korean label of a Monday-0 weekday number."""
    return F.get(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), weekday)


def hhmm_to_clock(t: Column) -> Column:
    """'HHmm' to 'HH:mm' by position; '2510' stays a label '25:10', never a time."""
    return F.concat(F.substring(t, 1, 2), F.lit(":"), F.substr(t, F.lit(3)))


# White space skipped before a typed number, as JavaScript's parseInt skips it:
# tab, line feed, vertical tab, form feed, carriage return, space, no-break
# space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space and the byte order mark.
TYPED_SPACE = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def leading_integer(text: Column) -> Column:
    """The leading decimal integer of typed text, else 0.

    Leading white space is skipped, then an optional sign and ASCII digits are
    read up to the first other character.  No digits, null text or a value
    outside the 64-bit range give 0.
    """
    digits = F.regexp_extract(text, rf"^{TYPED_SPACE}*([+-]?[0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def won(amount: Column) -> Column:
    """Whole won with comma thousands separators and the suffix 원."""
    return F.concat(F.format_number(amount, 0), F.lit("원"))
