"""Chat commands applied in daily runs, each from what the run before it published.

A run takes the messages sent on its local date.  It reads those above the owner's
published offset, lands its replies, and then publishes the new parameters and offsets
together as one version, named by the date.  Several days that wait are applied in one
pass: a message counts if its id is above everything that earlier days hold, and the
values after each day are looked up as of the day's last message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwatch import schemas
from snapwatch.operators import commands as cmd
from snapwatch.sources.state import latest_version, read_version, stage
from snapwatch.streaming.store import publish_state

RUNS = "owner_id bigint, last_id bigint, summary string, run_date date"
REPLIES = "owner_id bigint, ord int, update_id bigint, kind string, reply string, run_date date"


def _land(rows: DataFrame, folder: str) -> None:
    """Write rows by run date; a date that runs again replaces its own part only."""
    (rows.repartition("run_date", F.pmod("owner_id", F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(folder))


def read_above(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages that their day's run reads: ids above the saved offset and above all ids of earlier days."""
    days = messages.groupBy("owner_id", "run_date").agg(F.max("update_id").alias("newest"))
    earlier = Window.partitionBy("owner_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    floors = (days.withColumn("before", F.max("newest").over(earlier)).join(offsets.select("owner_id", "last_id"), "owner_id", "left")
              .select("owner_id", "run_date", F.greatest("before", "last_id").alias("floor")))
    return messages.join(floors, ["owner_id", "run_date"]).where("floor is null or update_id > floor").drop("floor")


def catch_up(spark: SparkSession, commands: DataFrame, offsets: DataFrame, params: DataFrame, state_path: str, outbox_path: str,
             upto: dt.date | None = None) -> None:
    """Apply the runs of all dates after the newest published one, up to ``upto``.

    ``offsets`` and ``params`` count only before the first run.  A date that was
    published is never applied again.  One whose run broke off before it published is
    done anew from the same version and lands the same replies.
    """
    newest = latest_version(spark, state_path)
    saved = params if newest is None else read_version(spark, state_path, "params", schemas.PARAMS, newest)
    read = offsets if newest is None else read_version(spark, state_path, "offsets", schemas.OFFSETS, newest)
    day = F.to_date("sent_ts")
    waiting = commands.where(F.date_format(day, "yyyyMMdd").cast("int") > (newest or 0))
    if upto is not None:
        waiting = waiting.where(day <= F.lit(upto))
    last = waiting.agg(F.max(day)).first()[0]
    if last is None:
        return
    messages = stage(read_above(cmd.distinct_commands(waiting).withColumn("run_date", day), read), "run_messages")
    unread = cmd.with_parts(messages)
    judged = stage(cmd.judge_writes(cmd.command_assignments(unread), saved), "judged_writes")

    dates = messages.select("owner_id", "update_id", "run_date")
    runs = messages.groupBy("owner_id", "run_date").agg(F.max("update_id").alias("last_id"))
    wrote = judged.where("accepted").select("owner_id", "update_id").distinct().join(dates, ["owner_id", "update_id"]).select("owner_id", "run_date").distinct()
    asks = runs.join(wrote, ["owner_id", "run_date"]).select("owner_id", F.col("last_id").alias("update_id"))
    summaries = stage(cmd.values_at(asks, judged, saved), "run_summaries")
    runs = runs.join(summaries.select("owner_id", F.col("update_id").alias("last_id"), F.col("reply").alias("summary")), ["owner_id", "last_id"], "left")

    replies = cmd.numbered_replies(cmd.answers(unread, judged, saved).unionByName(
        summaries.select("owner_id", "update_id", F.lit("summary").alias("kind"), "reply"))).join(dates, ["owner_id", "update_id"])
    first = replies.groupBy("owner_id", "run_date").agg(F.min("ord").alias("first"))
    replies = replies.join(first, ["owner_id", "run_date"]).withColumn("ord", F.col("ord") - F.col("first"))
    _land(replies.select("owner_id", "ord", "update_id", "kind", "reply", "run_date"), f"{outbox_path}/replies")
    _land(runs.select("owner_id", "last_id", "summary", "run_date"), f"{outbox_path}/runs")

    newest_read = messages.groupBy("owner_id").agg(F.max("update_id").alias("newest"))
    publish_state(spark, state_path, int(last.strftime("%Y%m%d")), {
        "params": cmd.current_params(judged, saved).select("owner_id", "key", "value"),
        "offsets": read.select("owner_id", "last_id").join(newest_read, "owner_id", "full").select("owner_id", F.greatest("last_id", "newest").alias("last_id"))})


def run_results(spark: SparkSession, outbox_path: str) -> DataFrame:
    """One row per owner and run that read a message: (owner_id, run_date, last_id, summary)."""
    return spark.read.schema(RUNS).parquet(f"{outbox_path}/runs").select("owner_id", "run_date", "last_id", "summary")


def run_replies(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Every reply of every run, numbered per owner and run."""
    return spark.read.schema(REPLIES).parquet(f"{outbox_path}/replies")
