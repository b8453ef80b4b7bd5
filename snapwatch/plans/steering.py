"""Alerts of watches that their owners steer by chat.

Every poll runs under the parameters that its owner had set by then: dates for board,
slot, cinema and title watches, and the phrase of title watches.  A poll that its
parameter does not ask for neither alerts nor changes what the watch remembers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators import changes, filters
from snapwatch.operators import commands as cmd
from snapwatch.plans import alerts, history
from snapwatch.sources import feeds
from snapwatch.sources.state import stage


def in_force(asks: DataFrame, writes: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``value`` to ``asks`` (owner_id, key, ts, ...): the parameter as it stood at ``ts``.

    Of the ``writes`` (owner_id, key, ts, update_id, ord, value) sent by then, the one with
    the newest message counts, whenever it was sent; before any, the saved value does.
    The newest write is found inside each day, and one row per day carries it on, so that
    an owner with very many polls is spread over many tasks.
    """
    key = ["owner_id", "key"]
    write = F.struct("update_id", "ord", "value")
    rest = [c for c in asks.columns if c not in (*key, "ts")]
    rows = (asks.select(*key, "ts", F.struct(*rest).alias("ask")).withColumn("write", F.lit(None).cast("struct<update_id:bigint,ord:int,value:string>"))
            .unionByName(writes.select(*key, "ts", F.lit(None).alias("ask"), write.alias("write")), allowMissingColumns=True)).withColumn("day", F.to_date("ts"))
    # Writes come before polls of the same moment.
    so_far = Window.partitionBy(*key, "day").orderBy("ts", F.col("ask").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "day").agg(F.max("write").alias("write")).select(*key, "day", F.max("write").over(earlier).alias("carried"))
    found = rows.withColumn("inside", F.max("write").over(so_far)).where("ask is not null").join(days, [*key, "day"])
    newest = F.greatest("inside", "carried")
    saved = cmd.saved_params(params).withColumnRenamed("value", "saved")
    return found.join(saved, key, "left").select(*key, "ts", "ask.*", F.when(newest.isNotNull(), newest["value"]).otherwise(F.col("saved")).alias("value"))


def steered_polls(polls: DataFrame, watches: DataFrame, writes: DataFrame, params: DataFrame) -> DataFrame:
    """Polls that their watch's parameter asks for, with the ``phrase`` of title watches.

    The parameter must name a date after the poll's own: for slots among others the date
    asked about, for cinemas and titles the watch's date.  Title watches need a phrase too.
    An unreadable value silences only the watches it steers; stock watches follow none.
    """
    w = watches.select("watch_id", "owner_id", "kind", "target_date")
    keys = F.create_map(*[F.lit(x) for kind, key in cmd.DATE_KEYS.items() for x in (kind, key)])
    active = polls.where(filters.active_hours(F.col("poll_ts"))).join(w, "watch_id")
    asks = active.where("kind != 'stock'").withColumn("key", keys[F.col("kind")]).withColumnRenamed("poll_ts", "ts")
    told = in_force(asks, writes, params)
    listed = F.when(F.col("kind") != "slots", F.array("value")).when(~F.col("value").startswith(","), F.split("value", ",", -1))
    dates = F.transform(listed, cmd.written_date)
    wanted = F.when(F.col("kind") == "slots", F.col("scope")).when(F.col("kind") == "board", F.get(dates, 0)).otherwise(F.col("target_date"))
    counts = told.where(F.array_contains(dates, wanted) & (wanted > F.to_date("ts"))).drop("value", "key")
    titles = in_force(counts.where("kind = 'title'").withColumn("key", F.lit("megat")), writes, params).where("value is not null")
    cols = [*polls.columns, "kind"]
    none = F.lit(None).cast("string").alias("phrase")
    return (counts.where("kind != 'title'").withColumnRenamed("ts", "poll_ts").select(*cols, none)
            .unionByName(titles.withColumnRenamed("ts", "poll_ts").select(*cols, F.col("value").alias("phrase")))
            .unionByName(active.where("kind = 'stock'").select(*cols, none)))


def steered_alerts(responses: DataFrame, watches: DataFrame, courses: DataFrame, baselines: DataFrame,
                   commands: DataFrame, offsets: DataFrame, params: DataFrame) -> DataFrame:
    """All alerts of steered watches: (watch_id, owner_id, kind, poll_ts, scope, message).

    Each kind keeps its policy and message.  Repeated board items give repeated rows;
    ``scope`` is null except for slots.
    """
    unread = cmd.unread_commands(commands, offsets)
    judged = cmd.judge_writes(cmd.command_assignments(unread), params).where("accepted")
    sent = cmd.distinct_commands(commands).select("owner_id", "update_id", F.col("sent_ts").alias("ts"))
    writes = stage(judged.join(sent, ["owner_id", "update_id"]).select("owner_id", "key", "ts", "update_id", "ord", "value"), "writes")

    polls, items = history.all_history(responses, watches, courses)
    counting = stage(steered_polls(polls, watches, writes, params), "steered_polls")
    shown = (feeds.showtimes_b(responses).join(counting.where("kind = 'title'").select("watch_id", "poll_ts", "phrase"), ["watch_id", "poll_ts"])
             .where(filters.title_contains(F.col("title"), F.col("phrase"))))
    titles = watches.where("kind = 'title'").select("watch_id")
    items = stage(items.join(titles, "watch_id", "left_anti").unionByName(history.start_items(shown)), "steered_items")

    def source(*kinds):
        own = counting.where(F.col("kind").isin(*kinds))
        return own.select(*polls.columns), changes._semi(items, own.where("ok").select(*changes.POLL))

    digest = lambda kinds: changes.sticky_digests(*source(*kinds), baselines)
    full = history.last_titles(counting.where("kind = 'title' and ok").select("watch_id", "poll_ts", "phrase"), shown)
    found = [alerts.board_alerts_from(source("board"), watches, baselines), alerts.slot_alerts_from(source("slots"), watches, baselines),
             alerts.screen_alerts_from(digest(["screens_a", "screens_b"]), watches), alerts.title_messages(digest(["title"]), full, watches),
             alerts.stock_alerts_from(source("stock"), watches, baselines)]
    none = F.lit(None).cast("date").alias("scope")
    rows = alerts.merge_alerts(*[f.select("watch_id", "owner_id", "poll_ts", "scope" if "scope" in f.columns else none, "message") for f in found])
    return rows.join(watches.select("watch_id", "kind"), "watch_id").select("watch_id", "owner_id", "kind", "poll_ts", "scope", "message")
