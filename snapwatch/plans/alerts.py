"""Alert jobs per watcher kind over the whole capture history.

Each job gates its polls (active hours 07:00-21:59, and the watch's target
date for dated kinds), derives the snapshot items and applies its state
policy: replace for boards and stock, first-seen (or scoped replace) for
slots, sticky for screens and titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators import changes
from snapwatch.plans import history
from snapwatch.sources.responses import STOCK, responses as read_responses
from snapwatch.sources.state import stage


def _owner(watches: DataFrame) -> DataFrame:
    return watches.select("watch_id", "owner_id", "name", "target_date")


def _read(captures: DataFrame, *sources: str) -> DataFrame:
    """Responses written once, since outcomes, items and titles all come from them."""
    return stage(read_responses(captures, *sources), "responses")


def _ok_gated(polls, items, watches, dated=True):
    """Gated polls and their items, each written once: both feed several policy branches."""
    gated = stage(history.gate(polls, watches, dated), "gated_polls")
    return gated, stage(changes._semi(items, gated.where("ok").select(*changes.POLL)), "gated_items")


# Gated poll history of each watcher kind: (polls, items) ready for its policy.

def board_source(responses: DataFrame, watches: DataFrame):
    polls, items = history.board_history(responses, watches)
    return _ok_gated(polls, items, history.of_kind(watches, "board"))


def slot_source(responses: DataFrame, watches: DataFrame, courses: DataFrame, require_all: bool = False):
    polls, items = history.slot_history(responses, watches, courses, require_all)
    return _ok_gated(polls, items, history.of_kind(watches, "slots"))


def screen_source(responses: DataFrame, watches: DataFrame):
    polls, items = history.screen_history(responses, watches)
    return _ok_gated(polls, items, history.of_kind(watches, "screens_a", "screens_b"))


def title_source(responses: DataFrame, watches: DataFrame):
    polls, items = history.title_history(responses, watches)
    return _ok_gated(polls, items, history.of_kind(watches, "title"))


def best_verdicts(responses: DataFrame, watches: DataFrame) -> DataFrame:
    """Verdict of each stock poll, written once: outcomes, items and alerts all come from it."""
    return stage(history.best_source(responses, watches), "stock_verdicts")


def stock_source(responses: DataFrame, watches: DataFrame, best: DataFrame | None = None):
    if best is None:
        best = best_verdicts(responses, watches)
    polls, items = history.stock_history(responses, watches, best)
    return _ok_gated(polls, items, history.of_kind(watches, "stock"), dated=False)


# Alerts of each kind from its gated source and the saved baseline.

def board_alerts_from(source, watches, baselines) -> DataFrame:
    polls, items = source
    new = changes.appearances(polls, items, baselines)
    return (new.join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", "pos", "item", F.col("item").alias("message")))


def slot_alerts_from(source, watches, baselines) -> DataFrame:
    polls, items = source
    first = changes.first_sightings(polls, items, baselines).dropDuplicates(["watch_id", "item"])
    return (first.join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", "scope", "item",
                    F.concat("item", F.lit(" opened")).alias("message")))


def slot_alerts_scoped_from(source, watches, baselines) -> DataFrame:
    polls, items = source
    new = changes.appearances(polls, items, baselines).dropDuplicates(
        ["watch_id", "poll_ts", "scope", "item"])
    return (new.join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", "scope", "item",
                    F.concat("item", F.lit(" opened")).alias("message")))


def _digest(items_col: str = "items"):
    return F.array_join(F.col(items_col), " ")


def screen_alerts_from(fired: DataFrame, watches) -> DataFrame:
    return (fired.join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", _digest().alias("digest"),
                    F.concat_ws(" ", "name", F.lit("opened in"),
                                F.date_format("target_date", "yyyyMMdd"), _digest()).alias("message")))


def title_alerts_from(fired: DataFrame, polls, responses, watches) -> DataFrame:
    return title_messages(fired, history.resolved_titles(polls, history.title_matches(responses, watches), watches), watches)


def title_messages(fired: DataFrame, titles: DataFrame, watches: DataFrame) -> DataFrame:
    """Alerts of fired title polls that name each poll's full title."""
    return (fired.join(titles, ["watch_id", "poll_ts"]).join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", "full_title", _digest().alias("digest"),
                    F.concat_ws(" ", "name", "full_title", F.lit("opened in"),
                                F.date_format("target_date", "yyyyMMdd"), _digest()).alias("message")))


def stock_alerts_from(source, watches, baselines) -> DataFrame:
    polls, items = source
    return (changes.appearances(polls, items, baselines).join(_owner(watches), "watch_id")
            .select("watch_id", "owner_id", "poll_ts", "item", F.col("item").alias("message")))


def restock_alerts_from(source, best, watches, baselines) -> DataFrame:
    """Stock alerts with the source of their poll's verdict in ``best`` (see :func:`best_verdicts`)."""
    sources = best.select("watch_id", "poll_ts", "source")
    return (stock_alerts_from(source, watches, baselines).join(sources, ["watch_id", "poll_ts"])
            .select("watch_id", "owner_id", "poll_ts", "source", "item", "message"))


def board_alerts(captures: DataFrame, watches: DataFrame, baselines: DataFrame) -> DataFrame:
    """New matching board posts under the replace policy; message is the item."""
    return board_alerts_from(board_source(_read(captures, "board"), watches), watches, baselines)


def slot_alerts(captures: DataFrame, watches: DataFrame, courses: DataFrame,
                baselines: DataFrame) -> DataFrame:
    """Newly opened tee times under the first-seen policy, one alert per watch and item."""
    src = slot_source(_read(captures, "slots"), watches, courses, False)
    return slot_alerts_from(src, watches, baselines)


def slot_alerts_scoped(captures: DataFrame, watches: DataFrame, courses: DataFrame,
                       baselines: DataFrame) -> DataFrame:
    """Replace policy per watch and date: a slot that reopens alerts again."""
    src = slot_source(_read(captures, "slots"), watches, courses, True)
    return slot_alerts_scoped_from(src, watches, baselines)


def screen_alerts(captures: DataFrame, watches: DataFrame, baselines: DataFrame) -> DataFrame:
    """Premium-screen digests under the sticky policy."""
    polls, items = screen_source(_read(captures, "feed_a", "feed_b"), watches)
    return screen_alerts_from(changes.sticky_digests(polls, items, baselines), watches)


def title_alerts(captures: DataFrame, watches: DataFrame, baselines: DataFrame) -> DataFrame:
    """Showtime digests for a title phrase under the sticky policy, naming the full title."""
    c = _read(captures, "feed_b")
    polls, items = title_source(c, watches)
    return title_alerts_from(changes.sticky_digests(polls, items, baselines), polls, c, watches)


def restock_alerts(captures: DataFrame, watches: DataFrame, baselines: DataFrame) -> DataFrame:
    """Stock watches whose colour and size came into stock since the previous ok poll."""
    c = _read(captures, *STOCK)
    best = best_verdicts(c, watches)
    return restock_alerts_from(stock_source(c, watches, best), best, watches, baselines)


# ---------------------------------------------------------------- outbox form

ALERT_COLS = ["alert_id", "owner_id", "watch_id", "kind", "poll_ts", "scope", "pos", "message"]


def alert_id(*cols) -> F.Column:
    """Deterministic id of an alert: SHA-256 of watch, poll time, scope and position."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def as_outbox(alerts: DataFrame, kind_of: DataFrame) -> DataFrame:
    """Project alerts of any kind to the outbox columns with their id."""
    df = alerts.join(kind_of.select("watch_id", "kind"), "watch_id")
    return df.select(alert_id("watch_id", "poll_ts", "scope", "pos").alias("alert_id"),
                     "owner_id", "watch_id", "kind", "poll_ts", "scope",
                     F.col("pos").cast("int").alias("pos"), "message")


def merge_alerts(*frames: DataFrame) -> DataFrame:
    """One bag of alerts from all watchers."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _outbox_rows(board, slots, screens, titles, stock, watches) -> DataFrame:
    none = F.lit(None).cast("date")
    board = board.select("watch_id", "owner_id", "poll_ts", none.alias("scope"), "pos", "message")
    w = Window.partitionBy("watch_id", "poll_ts", "scope").orderBy("item")
    slots = slots.select("watch_id", "owner_id", "poll_ts", "scope",
                         (F.row_number().over(w) - 1).alias("pos"), "message")
    rest = [f.select("watch_id", "owner_id", "poll_ts", none.alias("scope"), F.lit(0).alias("pos"), "message")
            for f in (screens, titles, stock)]
    return as_outbox(merge_alerts(board, slots, *rest), watches)


def run_watchers(captures, watches, courses, baselines):
    """Every watcher kind over ``captures``; see :func:`watch_responses`."""
    return watch_responses(_read(captures), watches, courses, baselines)


def watch_responses(c, watches, courses, baselines):
    """Every watcher kind over the responses ``c`` from the saved ``baselines``.

    Returns ``(outbox, next_baselines)``: all alerts in outbox form, and the
    baseline each watch leaves for the next run under its kind's policy:
    replace kinds (board, stock) keep the items of their last ok poll, sticky
    kinds (screens, title) the snapshot of their last firing poll, first-seen
    slots add every alerted item to what they had, each once.  Watches without an ok (or
    firing) poll keep their rows unchanged, repeats included.
    """
    board_src = board_source(c, watches)
    slot_src = slot_source(c, watches, courses, False)
    screen_src = screen_source(c, watches)
    title_src = title_source(c, watches)
    stock_best = best_verdicts(c, watches)
    stock_src = stock_source(c, watches, stock_best)

    screen_fired = stage(changes.sticky_digests(*screen_src, baselines), "screen_fired")
    title_fired = stage(changes.sticky_digests(*title_src, baselines), "title_fired")
    board = board_alerts_from(board_src, watches, baselines)
    slots = stage(slot_alerts_from(slot_src, watches, baselines), "slot_alerts")
    screens = screen_alerts_from(screen_fired, watches)
    titles = title_alerts_from(title_fired, title_src[0], c, watches)
    stock = restock_alerts_from(stock_src, stock_best, watches, baselines)
    outbox = _outbox_rows(board, slots, screens, titles, stock, watches)

    def last_ok_items(src):
        polls, items = src
        return changes._semi(items, changes.latest_ok(polls).select(*changes.POLL)) \
            .select("watch_id", "scope", "item")

    def last_fired_items(fired):
        last = fired.groupBy("watch_id", "scope").agg(F.max_by("items", "poll_ts").alias("items"))
        return last.select("watch_id", "scope", F.explode("items").alias("item"))

    replaced = [last_ok_items(board_src), last_ok_items(stock_src),
                last_fired_items(screen_fired), last_fired_items(title_fired)]
    moved = (board_src[0].where("ok").select("watch_id")
             .unionByName(stock_src[0].where("ok").select("watch_id"))
             .unionByName(screen_fired.select("watch_id"))
             .unionByName(title_fired.select("watch_id")).distinct())
    kept = baselines.select("watch_id", "scope", "item").join(moved, "watch_id", "left_anti")
    polled = slot_src[0].where("ok").select("watch_id").distinct()
    kept = kept.join(polled, "watch_id", "left_anti").unionByName(kept.join(polled, "watch_id", "left_semi").distinct())
    added = slots.select("watch_id", "scope", "item")
    state = merge_alerts(kept, added, *replaced)
    return outbox, state


def alert_outbox(captures, watches, courses, baselines) -> DataFrame:
    """All watcher alerts in outbox form; slot alerts are numbered by item within their poll."""
    return run_watchers(captures, watches, courses, baselines)[0]


def final_baselines(captures, watches, courses, baselines) -> DataFrame:
    """Saved state per watch after the whole history, under each kind's policy."""
    return run_watchers(captures, watches, courses, baselines)[1]


# Delivery rank of each alert kind within an owner's run; command replies first.
DELIVERY_RANK = {"reply": 0, "board": 1, "slots": 2, "screens_b": 3, "title": 4,
                 "screens_a": 5, "stock": 6}
# The watcher runs every five minutes: a run takes the commands that arrived
# since the previous one, then polls every active watch.
RUN_MINUTES = 5


def run_start(ts: F.Column) -> F.Column:
    """Start of the run slot holding ``ts``."""
    minute = F.date_trunc("minute", ts).cast("timestamp_ntz")
    return minute - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % RUN_MINUTES)


def sequence_alerts(alerts: DataFrame) -> DataFrame:
    """Number alerts per owner and run in delivery order, then by source position."""
    rank = F.create_map(*[x for k, v in DELIVERY_RANK.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("owner_id", "run_ts").orderBy(
        F.element_at(rank, F.col("kind")), "watch_id", "scope", "pos", "ref_id")
    return alerts.withColumn("delivery", (F.row_number().over(w) - 1).cast("int"))


def reply_rows(replies: DataFrame, commands: DataFrame) -> DataFrame:
    """Command replies as delivery rows: each goes out in the run after its message arrived."""
    sent = commands.select("update_id", "sent_ts").dropDuplicates(["update_id"])
    r = replies.join(sent, "update_id", "left")
    run = run_start(F.col("sent_ts")) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(RUN_MINUTES))
    return r.select(
        F.sha2(F.concat_ws("|", F.lit("reply"), F.col("owner_id").cast("string"),
                           F.col("ord").cast("string")), 256).alias("alert_id"),
        "owner_id", F.lit(None).cast("bigint").alias("watch_id"), F.lit("reply").alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("poll_ts"), F.lit(None).cast("date").alias("scope"),
        F.col("ord").alias("pos"), F.col("update_id").alias("ref_id"),
        F.col("reply").alias("message"), run.alias("run_ts"))


def all_alerts(outbox: DataFrame, replies: DataFrame, commands: DataFrame) -> DataFrame:
    """Watcher alerts and command replies in one table, numbered in delivery order per owner and run."""
    alerts = outbox.select("alert_id", "owner_id", "watch_id", "kind", "poll_ts", "scope", "pos",
                           F.lit(None).cast("bigint").alias("ref_id"), "message",
                           run_start(F.col("poll_ts")).alias("run_ts"))
    every = alerts.unionByName(reply_rows(replies, commands))
    return sequence_alerts(every).select(
        "owner_id", "run_ts", "delivery", "kind", "watch_id", "poll_ts", "scope", "pos", "ref_id",
        "alert_id", "message")
