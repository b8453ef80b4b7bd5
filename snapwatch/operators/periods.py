"""Card targets per period: an owner's resets of the tracker cut the edits into periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.functions import leading_integer
from snapwatch.operators import targets

#: Edits are numbered in blocks of so many, and small totals per block carry the count of
#: resets on, so that an owner with very many edits is spread over many tasks.
BLOCK = 1 << 16

CARD = ["owner_id", "card_id"]


def numbered_periods(card_events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each edit once, with its ``period``: how many of the owner's resets come before it."""
    e = targets.distinct_events(card_events).withColumn("blk", F.floor(F.col("seq") / block))
    reset = F.when(F.col("op") == "reset", 1).otherwise(0)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    inside = e.withColumn("inside", F.coalesce(F.sum(reset).over(before("owner_id", "blk").orderBy("seq")), F.lit(0)))
    blocks = e.groupBy("owner_id", "blk").agg(F.sum(reset).alias("resets"))
    carried = blocks.select("owner_id", "blk", F.coalesce(F.sum("resets").over(before("owner_id").orderBy("blk")), F.lit(0)).alias("carried"))
    return inside.join(carried, ["owner_id", "blk"]).withColumn("period", F.col("carried") + F.col("inside")).drop("blk", "inside", "carried")


def period_attainment(cards: DataFrame, scheduled: DataFrame, card_events: DataFrame, block: int = BLOCK) -> DataFrame:
    """Target attainment of every card in every period of its owner.

    Returns (owner_id, card_id, period, closed_ts, used, scheduled, remaining, progress,
    done).  ``closed_ts`` is the time of the reset that ended the period, null for the open
    one, which follows the last reset.  A period starts with nothing entered and nothing
    switched off.  Edits of unknown cards are ignored.  Sums are decimals, so they never
    overflow.
    """
    number = lambda c: F.col(c).cast("decimal(38,0)")
    edits = numbered_periods(card_events, block)
    closed = edits.where("op = 'reset'").select("owner_id", "period", F.col("event_ts").alias("closed_ts"))
    open_period = closed.groupBy("owner_id").agg((F.max("period") + 1).alias("period"), F.lit(None).cast("timestamp_ntz").alias("closed_ts"))
    cut = closed.unionByName(open_period)
    known = targets.distinct_cards(cards).select(*CARD, "target")
    rows = known.join(cut, "owner_id", "left").withColumn("period", F.coalesce("period", F.lit(0).cast("long")))

    used = (edits.where("op = 'set_used'").withColumn("amount", leading_integer(F.col("raw_value")))
            .groupBy(*CARD, "period").agg(F.max_by("amount", "seq").alias("used")))
    payments = scheduled.groupBy(*CARD, "payment_id").agg(F.sum(number("amount")).alias("amount"))
    every = payments.groupBy(*CARD).agg(F.sum("amount").alias("every"))
    off = (edits.where("op = 'toggle'").groupBy(*CARD, "period", "payment_id").count().where("count % 2 = 1")
           .join(payments, [*CARD, "payment_id"]).groupBy(*CARD, "period").agg(F.sum("amount").alias("off")))
    rows = rows.join(every, CARD, "left").join(used, [*CARD, "period"], "left").join(off, [*CARD, "period"], "left")

    zero = F.lit(0).cast("decimal(38,0)")
    planned = (F.coalesce("every", zero) - F.coalesce("off", zero)).cast("decimal(38,0)")
    rows = rows.select(*CARD, "period", "closed_ts", "target", F.coalesce("used", F.lit(0).cast("long")).alias("used"), planned.alias("scheduled"))
    return targets.attained(rows).select(*CARD, "period", "closed_ts", "used", "scheduled", "remaining", "progress", "done")
