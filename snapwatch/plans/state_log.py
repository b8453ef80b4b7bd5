"""Saved alert state as a log of changes, from which the state of any past day comes back.

All policies only look back: what a watch remembers after a day follows from the polls
up to that day.  Replace and sticky watches remember one snapshot, that of the day's
last ok or last firing poll; slots remember every item they ever alerted.  The log keeps
only differences between the states of successive days, so a day's part is as large as
what changed, and a poll that lands late changes the log from its own day on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators import changes
from snapwatch.plans import alerts
from snapwatch.sources.state import stage

LOG = ["watch_id", "day", "scope", "item", "change"]


def _snapshot_changes(days: DataFrame, held: DataFrame, baselines: DataFrame) -> DataFrame:
    """Differences between successive snapshots of each watch; the first compares with ``baselines``.

    ``days`` has a row per watch and day on which the snapshot was set, ``held`` its items.
    """
    order = Window.partitionBy("watch_id").orderBy("day")
    d = days.select("watch_id", "day", F.lead("day").over(order).alias("next_day"), F.lag("day").over(order).alias("last_day"))
    items = held.select("watch_id", "day", "item").distinct()
    before = (items.join(d.where("next_day is not null"), ["watch_id", "day"]).select("watch_id", F.col("next_day").alias("day"), "item")
              .unionByName(baselines.join(d.where("last_day is null"), "watch_id").select("watch_id", "day", "item").distinct()))
    both = items.withColumn("now", F.lit(True)).join(before.withColumn("was", F.lit(True)), ["watch_id", "day", "item"], "full")
    return both.where("now is null or was is null").select(
        "watch_id", "day", F.lit(None).cast("date").alias("scope"), "item", F.when(F.col("now"), "added").otherwise("removed").alias("change"))


def baseline_changes(responses: DataFrame, watches: DataFrame, courses: DataFrame, baselines: DataFrame) -> DataFrame:
    """What each day's polls added to or removed from every watch's saved state: (watch_id, day, scope, item, change).

    States are compared as sets of item texts.  An item that comes and goes within a day
    gives no row.  Applying all rows in day order to the items of ``baselines`` gives
    those of ``plans.alerts.final_baselines``.
    """
    day = F.to_date("poll_ts").alias("day")
    parts = []
    for source in (alerts.board_source(responses, watches), alerts.stock_source(responses, watches)):
        polls, items = source
        last = polls.where("ok").groupBy("watch_id", day).agg(F.max("poll_ts").alias("poll_ts"), F.max("scope").alias("scope"))
        parts.append((last, changes._semi(items, last).select("watch_id", day, "item")))
    for source in (alerts.screen_source(responses, watches), alerts.title_source(responses, watches)):
        fired = stage(changes.sticky_digests(*source, baselines), "fired")
        last = fired.groupBy("watch_id", day).agg(F.max_by("items", "poll_ts").alias("items"))
        parts.append((last, last.select("watch_id", "day", F.explode("items").alias("item"))))
    days, held = (alerts.merge_alerts(*[p[i].select(*c) for p in parts]) for i, c in ((0, ["watch_id", "day"]), (1, ["watch_id", "day", "item"])))
    known = baselines.join(watches.select("watch_id"), "watch_id", "left_semi")
    opened = alerts.slot_alerts_from(alerts.slot_source(responses, watches, courses), watches, baselines)
    return _snapshot_changes(days, held, known).unionByName(opened.select("watch_id", day, "scope", "item", F.lit("added").alias("change")))


def state_on(log: DataFrame, baselines: DataFrame, day: dt.date) -> DataFrame:
    """Items that every watch remembered after ``day``: (watch_id, item)."""
    steps = (log.where(F.col("day") <= F.lit(day)).select("watch_id", "item", "day", (F.col("change") == "added").alias("held"))
             .unionByName(baselines.select("watch_id", "item", F.lit(None).cast("date").alias("day"), F.lit(True).alias("held")).distinct()))
    newest = steps.groupBy("watch_id", "item").agg(F.max_by("held", F.struct(F.col("day").isNotNull(), "day")).alias("held"))
    return newest.where("held").select("watch_id", "item")


def add_days(log: DataFrame, folder: str) -> None:
    """Write the log split by day; only the days in it are replaced."""
    (log.repartitionByRange("day", "watch_id", "item").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))
