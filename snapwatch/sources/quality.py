"""Health of the landed responses: failure rates and landing delay per source and day.

Both reports are partial aggregations over the distinct responses, keyed by
(kind or source, local day), so a busy source only adds rows to combine
map-side, never a bigger task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators.changes import neighbours
from snapwatch.sources.captures import CAPTURE_KEY, classified


def capture_quality(captures: DataFrame, watches: DataFrame) -> DataFrame:
    """Distinct responses per watch kind, source, poll day and outcome, with the outcome's share of the day.

    A site that changes its format shows up as a rising ``feed_error`` or
    ``malformed`` share; one that starts refusing the collector as
    ``unauthorized`` or ``http_error``.
    """
    c = classified(captures).join(watches.select("watch_id", "kind"), "watch_id")
    counts = (c.groupBy("kind", "source", F.to_date("poll_ts").alias("poll_date"), "reason")
              .agg(F.count(F.lit(1)).alias("responses")))
    day = Window.partitionBy("kind", "source", "poll_date")
    return counts.withColumn("share", F.col("responses") / F.sum("responses").over(day))


def landing_delay(captures: DataFrame) -> DataFrame:
    """Per source and poll day: responses, mean and longest delay from poll to landing (seconds),
    and how many landed only after the same watch had already polled again."""
    responses = captures.select(*CAPTURE_KEY, "landed_ts").dropDuplicates(CAPTURE_KEY)
    polls = responses.select("watch_id", "poll_ts").distinct()
    nxt = neighbours(polls, ["watch_id"]).select("watch_id", "poll_ts", F.col("next_ts").alias("next_poll_ts"))
    delay = F.unix_micros(F.col("landed_ts").cast("timestamp")) - F.unix_micros(F.col("poll_ts").cast("timestamp"))
    r = responses.join(nxt, ["watch_id", "poll_ts"]).withColumn("delay_us", delay)
    late = F.coalesce(F.col("landed_ts") > F.col("next_poll_ts"), F.lit(False))
    return (r.groupBy("source", F.to_date("poll_ts").alias("poll_date"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 (F.avg("delay_us") / 1e6).alias("avg_delay_s"),
                 (F.max("delay_us") / 1e6).alias("max_delay_s"),
                 F.sum(late.cast("bigint")).alias("landed_after_next_poll")))
