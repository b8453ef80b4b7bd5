"""Poll history per watcher kind: the ``polls`` and ``items`` of every watch.

Each ``*_history`` function returns ``(polls, items)`` for one watcher kind,
ungated (every landed poll).  ``polls`` has one row per (watch_id, poll_ts,
scope) with ``ok`` and ``reason``; ``items`` holds the snapshot of each poll
in source order with a 0-based ``pos``.  The change-detection operators take
these two frames, so every watcher shares one implementation of each policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.functions import py_strip, weekday_label
from snapwatch.operators import filters
from snapwatch.operators.stock import best_source
from snapwatch.sources import feeds
from snapwatch.sources.captures import POLL_KEY

ITEM_COLS = ["watch_id", "poll_ts", "scope", "pos", "item"]
POLL_COLS = ["watch_id", "poll_ts", "scope", "ok", "reason"]


def of_kind(watches: DataFrame, *kinds: str) -> DataFrame:
    return watches.where(F.col("kind").isin(*kinds))


def _renumber(df: DataFrame, order: list) -> DataFrame:
    """0-based ``pos`` of each row within its poll, by ``order`` (bounded per poll)."""
    w = Window.partitionBy(*POLL_KEY).orderBy(*order)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def _join_on_poll(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the poll key; ``scope`` is null outside slot watches, so it matches null-safely."""
    cond = (left["watch_id"] == right["watch_id"]) & (left["poll_ts"] == right["poll_ts"]) \
        & left["scope"].eqNullSafe(right["scope"])
    rest = [c for c in right.columns if c not in POLL_KEY]
    return left.join(right, cond, how).select(*[left[c] for c in left.columns], *[right[c] for c in rest])


def capture_summary(responses: DataFrame) -> DataFrame:
    """Per poll: the first failing response by seq and the count of ok slot course feeds."""
    fail = F.when(~F.col("ok"), F.struct("seq", "reason"))
    course_ok = F.when(F.col("ok") & (F.col("source") == "slots") & F.col("seq").between(1, 3),
                       F.col("seq"))
    return responses.groupBy(*POLL_KEY).agg(
        F.min(fail).alias("first_fail"),
        F.count_distinct(course_ok).alias("n_course_ok"),
        F.count(F.lit(1)).alias("n_captures"))


def _outcome(summary: DataFrame, ok: Column, reason: Column) -> DataFrame:
    return summary.select(*POLL_KEY, ok.alias("ok"),
                          F.when(ok, F.lit(None).cast("string")).otherwise(reason).alias("reason"))


# ---------------------------------------------------------------- board

def board_rows(responses: DataFrame) -> DataFrame:
    """Table rows of status-200 board pages (seq >= 1) with the post date and weekday."""
    rows = responses.where(F.col("source") == "board").select(
        "watch_id", "poll_ts", "scope", "seq", F.posexplode("cells").alias("row_pos", "cells"))
    post_date = F.try_to_date(F.get("cells", 1), "yyyy-M-d")
    return rows.select(
        "watch_id", "poll_ts", "scope", "seq", "row_pos", "cells",
        F.size("cells").cast("int").alias("n_cells"),
        post_date.alias("post_date"),
        F.weekday(post_date).cast("int").alias("weekday"))


def board_matches(rows: DataFrame, watches: DataFrame) -> DataFrame:
    """Board rows kept by each watch's weekdays, hour prefixes and banned words, as item text.

    Stored pages are small for the many rows they hold, so the planner could take the rows
    for the smaller side and broadcast them; the hint builds on the watches instead.
    """
    w = of_kind(watches, "board").select("watch_id", "weekdays", "hours", "banned").hint("shuffle_hash")
    good = rows.where((F.col("n_cells") >= 7) & F.col("post_date").isNotNull())
    c = [F.get("cells", i) for i in range(7)]
    content = F.regexp_replace(c[6], "\n", " ")
    label = weekday_label(F.col("weekday"))
    keep = (filters.on_weekdays(F.col("weekday"), F.col("weekdays"))
            & filters.in_hours(c[3], F.col("hours"))
            & filters.without_keywords(content, F.col("banned")))
    item = py_strip(F.concat_ws(" ", c[1], label, c[2], c[3], c[4], c[5], content))
    return (good.join(w, "watch_id").where(keep)
            .select("watch_id", "poll_ts", "scope", "seq", "row_pos",
                    label.alias("label"), item.alias("item")))


def board_history(responses: DataFrame, watches: DataFrame):
    """Board polls fail on any non-200 page or any short or undated row."""
    board = responses.where(F.col("source") == "board")
    rows = board_rows(board)
    bad = (rows.where((F.col("n_cells") < 7) | F.col("post_date").isNull())
           .select(*POLL_KEY).distinct().withColumn("bad_row", F.lit(True)))
    summary = _join_on_poll(capture_summary(board), bad, "left")
    reason = F.coalesce(F.col("first_fail.reason"),
                        F.when(F.col("bad_row"), F.lit("bad_row")))
    polls = _outcome(summary, reason.isNull(), reason)
    items = _renumber(board_matches(rows, watches), ["seq", "row_pos"]).select(*ITEM_COLS)
    return polls, items


# ---------------------------------------------------------------- slots

def slot_text(rtime: Column, course_name: Column, scope: Column) -> Column:
    """Item text of a tee time: '{rtime}: {course_name} {yyyy-MM-dd}'."""
    return F.concat(rtime, F.lit(": "), course_name, F.lit(" "), F.date_format(scope, "yyyy-MM-dd"))


def slot_items(rows: DataFrame, watches: DataFrame) -> DataFrame:
    """Slot rows kept by the watch's hours as '{rtime}: {course_name} {yyyy-MM-dd}'."""
    w = of_kind(watches, "slots").select("watch_id", "hours")
    kept = rows.join(w, "watch_id").where(filters.in_hours(F.col("rtime"), F.col("hours")))
    item = slot_text(F.col("rtime"), F.col("course_name"), F.col("scope"))
    return _renumber(kept.withColumn("item", item).withColumnRenamed("pos", "feed_pos"),
                     ["seq", "feed_pos"]).select(*ITEM_COLS)


def slot_history(responses: DataFrame, watches: DataFrame, courses: DataFrame,
                 require_all: bool = False):
    """Slot polls per (watch, poll time, scope).

    With ``require_all`` a poll is ok only when all three course feeds are ok
    (scoped policy); otherwise one ok course feed suffices (first-seen), since
    partial rows never retract an alert there.
    """
    slots = responses.where(F.col("source") == "slots")
    summary = capture_summary(slots)
    ok = (F.col("n_course_ok") == 3) if require_all else (F.col("n_course_ok") > 0)
    polls = _outcome(summary, ok, F.coalesce(F.col("first_fail.reason"), F.lit("no_source")))
    items = slot_items(feeds.slot_rows(slots, courses), watches)
    return polls, items


# ---------------------------------------------------------------- screens and titles

def premium_showtimes(responses: DataFrame, watches: DataFrame) -> DataFrame:
    """Feed A rows of screens_a watches and feed B rows of screens_b watches of the asked kinds."""
    def pick(rows, kind):
        w = of_kind(watches, kind).select("watch_id", "kinds")
        return (rows.join(w, "watch_id").where(filters.of_kinds(F.col("kind"), F.col("kinds")))
                .select("watch_id", "poll_ts", "pos", "kind", "start"))
    a = pick(feeds.showtimes_a(responses), "screens_a")
    b = pick(feeds.showtimes_b(responses).drop("title"), "screens_b")
    return a.unionByName(b)


def title_matches(responses: DataFrame, watches: DataFrame) -> DataFrame:
    """Feed B rows of title watches whose title holds the watch's phrase."""
    w = of_kind(watches, "title").select("watch_id", "phrase")
    return (feeds.showtimes_b(responses).join(w, "watch_id")
            .where(filters.title_contains(F.col("title"), F.col("phrase")))
            .select("watch_id", "poll_ts", "pos", "start", "title"))


def _feed_polls(responses: DataFrame, sources) -> DataFrame:
    summary = capture_summary(responses.where(F.col("source").isin(*sources)))
    return _outcome(summary, F.col("first_fail").isNull(), F.col("first_fail.reason"))


def start_items(kept: DataFrame) -> DataFrame:
    """Start times of kept showtimes as the items of their polls."""
    rows = kept.select("watch_id", "poll_ts", F.lit(None).cast("date").alias("scope"),
                       F.col("pos").alias("feed_pos"), F.col("start").alias("item"))
    return _renumber(rows, ["feed_pos"]).select(*ITEM_COLS)


def screen_history(responses: DataFrame, watches: DataFrame):
    """Screens polls fail on any failing feed response; items are kept start times."""
    polls = _feed_polls(responses, ["feed_a", "feed_b"])
    polls = polls.join(of_kind(watches, "screens_a", "screens_b").select("watch_id"), "watch_id", "left_semi")
    return polls, start_items(premium_showtimes(responses, watches))


def title_history(responses: DataFrame, watches: DataFrame):
    polls = _feed_polls(responses, ["feed_b"])
    polls = polls.join(of_kind(watches, "title").select("watch_id"), "watch_id", "left_semi")
    return polls, start_items(title_matches(responses, watches))


def last_titles(polls: DataFrame, matches: DataFrame) -> DataFrame:
    """Full title per poll (watch_id, poll_ts, phrase): the last match in feed order, else the phrase."""
    last = matches.groupBy("watch_id", "poll_ts").agg(F.max_by(F.struct("title"), "pos").alias("last"))
    return polls.join(last, ["watch_id", "poll_ts"], "left").select(
        "watch_id", "poll_ts", F.col("last").isNotNull().alias("matched"),
        F.when(F.col("last").isNotNull(), F.col("last.title")).otherwise(F.col("phrase")).alias("full_title"))


def resolved_titles(polls: DataFrame, matches: DataFrame, watches: DataFrame) -> DataFrame:
    """Full title per ok title poll under each watch's own phrase."""
    phrases = of_kind(watches, "title").select("watch_id", "phrase")
    return last_titles(polls.where(F.col("ok")).select("watch_id", "poll_ts").join(phrases, "watch_id"), matches)


# ---------------------------------------------------------------- stock

def stock_item(name: Column, size: Column) -> Column:
    """Item text of an in-stock watch: '{name} {size} 재고있음' (size as written in the watch)."""
    return F.concat_ws(" ", name, size, F.lit("재고있음"))


def stock_history(responses: DataFrame, watches: DataFrame, best: DataFrame | None = None):
    """Stock polls are ok when some landed response is usable (see ``best_source``).

    A failed poll has the reason of its first failing response, or 'no_source' where all
    responses came but none names the product.  ``best`` is what ``best_source`` gives,
    where that is at hand.
    """
    if best is None:
        best = best_source(responses, watches)
    fails = capture_summary(responses.where(F.col("source").startswith("stock_"))).select("watch_id", "poll_ts", "first_fail.reason")
    polls = best.join(fails, ["watch_id", "poll_ts"], "left").select(
        "watch_id", "poll_ts", F.lit(None).cast("date").alias("scope"), "ok",
        F.when(~F.col("ok"), F.coalesce("reason", F.lit("no_source"))).alias("reason"))
    w = of_kind(watches, "stock").select("watch_id", "name", "size")
    items = (best.where(F.col("ok") & F.col("in_stock")).join(w, "watch_id")
             .select("watch_id", "poll_ts", F.lit(None).cast("date").alias("scope"),
                     F.lit(0).alias("pos"), stock_item(F.col("name"), F.col("size")).alias("item")))
    return polls, items


# ---------------------------------------------------------------- all kinds

def all_history(responses: DataFrame, watches: DataFrame, courses: DataFrame, all_courses: bool = False):
    """Polls and items of every watch kind (``poll_outcomes`` and the snapshot items).

    With ``all_courses`` a slot poll is ok only if all its course feeds are.
    """
    parts = [board_history(responses, watches), slot_history(responses, watches, courses, all_courses),
             screen_history(responses, watches), title_history(responses, watches), stock_history(responses, watches)]
    polls = parts[0][0]
    items = parts[0][1]
    for p, i in parts[1:]:
        polls = polls.unionByName(p)
        items = items.unionByName(i)
    return polls.select(*POLL_COLS), items


def poll_snapshots(polls: DataFrame, items: DataFrame) -> DataFrame:
    """Each poll with its items as an ordered array: null when failed, [] when ok and empty."""
    from snapwatch.operators.changes import snapshot_arrays
    arrays = snapshot_arrays(items)
    return (_join_on_poll(polls, arrays, "left")
            .select(*POLL_KEY, "ok",
                    F.when(F.col("ok"), F.coalesce("items", F.array().cast("array<string>")))
                    .alias("items")))


def gate(polls: DataFrame, watches: DataFrame, dated: bool = True) -> DataFrame:
    """Polls that may alert: active hours, and before the watch's target date when ``dated``."""
    w = watches.select("watch_id", "target_date")
    keep = filters.active_hours(F.col("poll_ts"))
    if dated:
        keep = keep & filters.before_target(F.col("poll_ts"), F.col("target_date"))
    return polls.join(w, "watch_id").where(keep).select(*polls.columns)


def silent_watches(polls: DataFrame, items: DataFrame, watches: DataFrame, alerted: DataFrame) -> DataFrame:
    """Why a watch never alerted: (watch_id, owner_id, kind, reason, polls, ok_polls, last_ok) for each watch not in ``alerted``.

    The reason is the first that holds: 'not_polled'; 'inactive', no poll that may alert
    by its hour and the watch's date; 'failing', none of these is ok; 'no_match', none of
    the ok ones has an item; 'nothing_new'.  ``ok_polls`` counts the ok ones that may
    alert, ``last_ok`` is the latest of them.
    """
    silent = watches.join(alerted.select("watch_id").distinct(), "watch_id", "left_anti").select("watch_id", "owner_id", "kind", "target_date")
    active = filters.active_hours(F.col("poll_ts")) & ((F.col("kind") == "stock") | filters.before_target(F.col("poll_ts"), F.col("target_date")))
    p = polls.join(silent, "watch_id").withColumn("active", active).withColumn("counts", F.col("active") & F.col("ok"))
    full = items.select(*POLL_KEY).distinct().withColumn("full", F.lit(True))
    sums = _join_on_poll(p, full, "left").groupBy("watch_id").agg(
        F.count("*").alias("polls"), F.count_if(F.col("counts")).alias("ok_polls"), F.max(F.when(F.col("counts"), F.col("poll_ts"))).alias("last_ok"),
        F.count_if(F.col("active")).alias("active"), F.count_if(F.col("counts") & F.col("full")).alias("full"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)) == 0
    reason = (F.when(none("polls"), "not_polled").when(none("active"), "inactive").when(none("ok_polls"), "failing")
              .when(none("full"), "no_match").otherwise("nothing_new"))
    return silent.join(sums, "watch_id", "left").select(
        "watch_id", "owner_id", "kind", reason.alias("reason"), F.coalesce("polls", F.lit(0)).alias("polls"), F.coalesce("ok_polls", F.lit(0)).alias("ok_polls"), "last_ok")
