"""Column expressions built from Spark built-ins, shared by the operators."""

from snapwatch.functions.text import (
    WEEKDAY_LABELS,
    py_strip,
    weekday_label,
    hhmm_to_clock,
    leading_integer,
    won,
)
