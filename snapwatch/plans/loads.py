"""Daily loads of landed responses into one store of extracted rows.

A load takes the responses that landed on its local date, reads their bodies once and
adds what they say to the store, split by load date, source and poll day.  All alert
jobs can then run over the store and never see a body.  Failed responses are kept apart
with their reason.  Several waiting dates are loaded in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwatch import schemas
from snapwatch.sources.captures import CAPTURE_KEY
from snapwatch.sources.responses import responses
from snapwatch.sources.state import latest_version
from snapwatch.streaming.store import publish_state

SPLIT = ["load_date", "source", "poll_day"]


def _add(rows: DataFrame, folder: str) -> None:
    """Write rows split by date, source and poll day; a date that is loaded again replaces its own part.

    Ranges on the split, watch and time keep a task to a few folders, while a busy day
    still spreads over many tasks.
    """
    (rows.repartitionByRange(*SPLIT, "watch_id", "poll_ts").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*SPLIT).parquet(folder))


def _read(spark: SparkSession, folder: str) -> DataFrame:
    extra = [T.StructField("load_date", T.DateType()), T.StructField("poll_day", T.DateType())]
    return spark.read.schema(T.StructType([*schemas.RESPONSES.fields, *extra])).parquet(folder)


def load_waiting(spark: SparkSession, captures: DataFrame, store: str, upto: dt.date | None = None) -> None:
    """Load all landing dates after the newest complete load, up to ``upto``.

    The store gets its rows first; the load then counts as done.  One that broke off is
    done again and writes the same rows to the same places.
    """
    done = latest_version(spark, f"{store}/loads")
    day = F.to_date("landed_ts")
    waiting = captures.where(F.date_format(day, "yyyyMMdd").cast("int") > (done or 0))
    if upto is not None:
        waiting = waiting.where(day <= F.lit(upto))
    last = waiting.agg(F.max(day)).first()[0]
    if last is None:
        return
    rows = responses(waiting).withColumns({"load_date": day, "poll_day": F.to_date("poll_ts")})
    _add(rows, f"{store}/responses")
    loaded = _read(spark, f"{store}/responses").where(F.date_format("load_date", "yyyyMMdd").cast("int") > (done or 0))
    failed = loaded.where("not ok").select(*CAPTURE_KEY, "status", "reason", "landed_ts", "load_date", "poll_day")
    _add(failed, f"{store}/failed")
    publish_state(spark, f"{store}/loads", int(last.strftime("%Y%m%d")), {"dates": loaded.select("load_date").distinct()})


def stored_responses(spark: SparkSession, store: str, *sources: str) -> DataFrame:
    """What all loaded responses say, for any job that takes responses; only ``sources``, if given."""
    rows = _read(spark, f"{store}/responses")
    if sources:
        rows = rows.where(F.col("source").isin(*sources))
    return rows.select(*[f.name for f in schemas.RESPONSES]).dropDuplicates(CAPTURE_KEY)


def load_summary(spark: SparkSession, store: str, courses: DataFrame) -> DataFrame:
    """Per load, source and poll day: (load_date, source, poll_day, responses, failed, rows_added).

    ``rows_added`` counts the rows that the extraction jobs give: feed A showings with a
    start time, and tee times of known courses.
    """
    known = courses.select("course").distinct().withColumn("known", F.lit(True))
    size = lambda rows: F.coalesce(F.size(rows), F.lit(0))
    shown = F.filter("showings", lambda s: (F.col("source") != "feed_a") | s["start"].isNotNull())
    count = size("cells") + F.when(F.col("known"), size("times")).otherwise(0) + size(shown) + size("variants") + size("options")
    return (_read(spark, f"{store}/responses").join(known, "course", "left").groupBy(*SPLIT)
            .agg(F.count("*").alias("responses"), F.count_if(~F.col("ok")).alias("failed"), F.sum(count.cast("long")).alias("rows_added")))
