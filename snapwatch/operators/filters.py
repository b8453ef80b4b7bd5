"""Row filters and criteria, taking literals or columns of ``watches``.

A null criteria list keeps every row, so one job serves every watch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def on_weekdays(weekday: Column, days: Column) -> Column:
    """Monday-0 weekday is one of ``days``."""
    return days.isNull() | F.coalesce(F.array_contains(days, weekday), F.lit(False))


def in_hours(time_text: Column, prefixes: Column) -> Column:
    """First three characters of a time label ('06:') are one of ``prefixes``."""
    return prefixes.isNull() | F.coalesce(
        F.array_contains(prefixes, F.substring(time_text, 1, 3)), F.lit(False))


def without_keywords(text: Column, words: Column) -> Column:
    """Text contains none of ``words`` (case-sensitive substrings; '' matches everything)."""
    return words.isNull() | ~F.coalesce(
        F.exists(words, lambda w: F.instr(text, w) > 0), F.lit(False))


def of_kinds(kind: Column, kinds: Column) -> Column:
    """Screen kind is exactly one of ``kinds`` (case and white space matter)."""
    return F.coalesce(F.array_contains(kinds, kind), F.lit(False))


def title_contains(title: Column, phrase: Column) -> Column:
    """Literal, case-sensitive substring test; an empty phrase matches every row."""
    return (phrase == "") | F.coalesce(F.instr(title, phrase) > 0, F.lit(False))


def future_watches(watches: DataFrame, as_of) -> DataFrame:
    """Watches still to poll on local date ``as_of``: dated strictly after it, stock always."""
    d = F.lit(as_of).cast("date")
    keep = (F.col("kind") == "stock") | (F.col("target_date") > d)
    return watches.where(keep).select(
        "watch_id", "owner_id", "kind",
        F.when(F.col("kind") == "stock", F.lit(None))
        .otherwise(F.datediff("target_date", d)).cast("int").alias("days_left"))


def active_hours(ts: Column, first: int = 7, last: int = 21) -> Column:
    """Local poll time from ``first``:00 to ``last``:59."""
    return F.hour(ts).between(first, last)


def before_target(ts: Column, target_date: Column) -> Column:
    """The poll's local date is before the watch's target date (null target: never)."""
    return F.coalesce(F.to_date(ts) < target_date, F.lit(False))
