"""How long items stay available: runs of successive ok polls that hold the same item.

Polls are numbered per watch and scope.  An item's polls with successive numbers make
one spell.  They are joined in two steps, so that no task holds the whole history of a
watch: first inside each day, then across days.  Only spells that reach the first or
last poll of their day can go on in another day, at most two per item and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators import changes

SCOPE = ["watch_id", "scope"]
ITEM = [*SCOPE, "item"]


def numbered_polls(polls: DataFrame) -> DataFrame:
    """Ok polls with the next ok poll's time, their number ``n`` per watch and scope, and the first and last number of their day."""
    p = changes.ok_polls(polls).withColumn("day", F.to_date("poll_ts"))
    days = p.groupBy(*SCOPE, "day").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*SCOPE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    inside = p.withColumn("i", F.row_number().over(Window.partitionBy(*SCOPE, "day").orderBy("poll_ts")))
    return (inside.join(days, changes._same(inside, days, [*SCOPE, "day"]), "inner")
            .select(inside["watch_id"], inside["scope"], inside["day"], "poll_ts", "next_ts", (F.col("start") + F.col("i")).alias("n"),
                    (F.col("start") + 1).alias("day_first"), (F.col("start") + F.col("size")).alias("day_last")))


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rows of the same ``keys`` whose poll numbers follow on from one another."""
    order = Window.partitionBy(*keys).orderBy("first_n")
    new = F.coalesce(F.col("first_n") != F.lag("last_n").over(order) + 1, F.lit(True))
    rows = rows.withColumn("spell", F.sum(F.when(new, 1).otherwise(0)).over(order))
    return rows.groupBy(*keys, "spell").agg(
        F.min("first_seen").alias("first_seen"), F.max_by("gone_ts", "last_n").alias("gone_ts"), F.max("last_seen").alias("last_seen"),
        F.min("first_n").alias("first_n"), F.max("last_n").alias("last_n"), F.min("day_first").alias("day_first"), F.max("day_last").alias("day_last")).drop("spell")


def availability_history(polls: DataFrame, items: DataFrame) -> DataFrame:
    """One row per spell: (watch_id, scope, item, first_seen, last_seen, gone_ts, n_polls).

    ``gone_ts`` is the next ok poll after the spell, the first to lack the item, and null
    while the item is still there.  Failed polls neither end nor lengthen a spell; an item
    repeated in a poll counts once; an item that returns starts a new spell.
    """
    p = numbered_polls(polls)
    seen = items.select(*changes.POLL, "item").distinct()
    rows = seen.join(p, changes._same(seen, p, changes.POLL), "inner").select(
        seen["watch_id"], seen["scope"], "item", "day", seen["poll_ts"].alias("first_seen"), seen["poll_ts"].alias("last_seen"),
        F.col("next_ts").alias("gone_ts"), F.col("n").alias("first_n"), F.col("n").alias("last_n"), "day_first", "day_last")
    daily = _joined(rows, [*ITEM, "day"]).drop("day")
    at_edge = (F.col("first_n") == F.col("day_first")) | (F.col("last_n") == F.col("day_last"))
    whole = daily.where(~at_edge).unionByName(_joined(daily.where(at_edge), ITEM))
    return whole.select(*ITEM, "first_seen", "last_seen", "gone_ts", (F.col("last_n") - F.col("first_n") + 1).alias("n_polls"))


def opening_lifetimes(spells: DataFrame, polls: DataFrame, watches: DataFrame) -> DataFrame:
    """Share of items still available a number of minutes after they appeared: (kind, minutes, at_risk, ended, still_open).

    Spells that were there at the first ok poll of their watch and scope have no known
    start and are left out.  Spells that still last count as open for as long as they were
    seen (the Kaplan-Meier estimate).  The rows of a kind are one per length in minutes.
    """
    first = polls.where("ok").groupBy(*SCOPE).agg(F.min("poll_ts").alias("first_poll"))
    s = (spells.join(first, changes._same(spells, first, SCOPE), "inner").where(F.col("first_seen") > F.col("first_poll"))
         .select(spells["watch_id"], "first_seen", "last_seen", "gone_ts").join(watches.select("watch_id", "kind"), "watch_id"))
    minutes = F.timestamp_diff("MINUTE", "first_seen", F.coalesce("gone_ts", "last_seen"))
    lengths = s.groupBy("kind", minutes.alias("minutes")).agg(F.count("*").alias("spells"), F.count("gone_ts").alias("ended"))
    longer = Window.partitionBy("kind").orderBy(F.desc("minutes"))
    rows = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
    # A product as a sum of logarithms; once a length ends all spells at risk, nothing stays open.
    left = 1 - F.col("ended") / F.col("at_risk")
    shorter = Window.partitionBy("kind").orderBy("minutes")
    open_share = F.when(F.min(left).over(shorter) > 0, F.exp(F.sum(F.when(left > 0, F.log(left))).over(shorter))).otherwise(0.0)
    return rows.select("kind", "minutes", "at_risk", "ended", open_share.alias("still_open"))
