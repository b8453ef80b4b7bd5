"""Runnable jobs: each takes a SparkSession and a data root and returns a DataFrame.

The data root holds the stored tables as ``<root>/<table>.parquet``.  Jobs
with a date parameter take it as ``as_of`` (a local date); everything else is
read from the tables, never from the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwatch import schemas
from snapwatch.operators import changes, commands as cmd, filters, periods, spells, stock, targets
from snapwatch.plans import alerts, command_runs, history, loads, sharing, state_log, steering
from snapwatch.sources import feeds, html, quality
from snapwatch.sources.captures import active_polls as _active_polls
from snapwatch.sources.captures import classified as _classified
from snapwatch.sources.captures import classify_captures
from snapwatch.sources.responses import STOCK, responses
from snapwatch.sources.state import (
    latest_version, read_outbox, read_state, read_version, stage, work_dir, write_outbox,
    write_state, write_version,
)
from snapwatch.sources.tables import Lake

# Courses a slot poll asks about (the fourth course of the dimension is never polled).
POLLED_COURSES = [1, 2, 3]

# Local date used when a job is run without one.
DEFAULT_AS_OF = _dt.date(2026, 3, 1)

POLL = ["watch_id", "poll_ts", "scope"]


def _lake(spark, root) -> Lake:
    return Lake(spark, root)


# ---------------------------------------------------------------- captures and extraction

def classify_captures_job(spark: SparkSession, root: str) -> DataFrame:
    return _classified(_lake(spark, root).captures)


def capture_quality_job(spark, root):
    lake = _lake(spark, root)
    return quality.capture_quality(lake.captures, lake.watches)


def landing_delay_job(spark, root):
    return quality.landing_delay(_lake(spark, root).captures)


def active_polls_job(spark, root):
    return _active_polls(_lake(spark, root).captures)


def page_frontier_job(spark, root):
    c = classify_captures(_lake(spark, root).captures)
    first = c.where((F.col("source") == "board") & (F.col("seq") == 0) & (F.col("status") == 200))
    labels = html.pager_labels(first)
    url = F.when(F.col("page").isNotNull(),
                 F.concat(F.col("url"), F.lit("?page="), F.col("page").cast("string")))
    return labels.select("watch_id", "poll_ts", "pos", "label", "page", url.alias("url"))


def board_rows_job(spark, root):
    return history.board_rows(responses(_lake(spark, root).captures, "board")).drop("scope")


def csrf_tokens_job(spark, root):
    c = classify_captures(_lake(spark, root).captures).where(
        (F.col("source") == "slots") & (F.col("seq") == 0))
    token = F.when(F.col("status") == 200, html.meta_content(F.col("body"), "_csrf"))
    return c.select("watch_id", "poll_ts", "scope", token.alias("token")).dropDuplicates(POLL)


def jsonld_blocks_job(spark, root):
    return feeds.jsonld_blocks(_lake(spark, root).captures)


def product_variants_job(spark, root):
    return feeds.product_variants(responses(_lake(spark, root).captures, "stock_proxy", "stock_direct"))


def variation_options_job(spark, root):
    return feeds.variation_options(responses(_lake(spark, root).captures, "stock_variation"))


def slot_rows_job(spark, root):
    lake = _lake(spark, root)
    return feeds.slot_rows(responses(lake.captures, "slots"), lake.courses).drop("seq")


def showtimes_a_job(spark, root):
    return feeds.showtimes_a(responses(_lake(spark, root).captures, "feed_a"))


def showtimes_b_job(spark, root):
    return feeds.showtimes_b(responses(_lake(spark, root).captures, "feed_b"))


def board_matches_job(spark, root):
    lake = _lake(spark, root)
    return history.board_matches(history.board_rows(responses(lake.captures, "board")), lake.watches) \
        .drop("scope")


def premium_showtimes_job(spark, root):
    lake = _lake(spark, root)
    return history.premium_showtimes(responses(lake.captures, "feed_a", "feed_b"), lake.watches)


def title_matches_job(spark, root):
    lake = _lake(spark, root)
    return history.title_matches(responses(lake.captures, "feed_b"), lake.watches)


def showtime_digests_job(spark, root):
    lake = _lake(spark, root)
    c = stage(responses(lake.captures, "feed_a", "feed_b"), "responses")
    parts = [history.screen_history(c, lake.watches), history.title_history(c, lake.watches)]
    out = None
    for polls, items in parts:
        kept = changes._semi(items, polls.where("ok").select(*POLL))
        d = kept.groupBy("watch_id", "poll_ts").agg(
            F.count(F.lit(1)).cast("int").alias("n"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "item"))),
                                     lambda s: s["item"]), " ").alias("digest"))
        out = d if out is None else out.unionByName(d)
    from snapwatch.functions import py_strip
    return out.select("watch_id", "poll_ts", "n", py_strip(F.col("digest")).alias("digest"))


def resolved_titles_job(spark, root):
    lake = _lake(spark, root)
    c = stage(responses(lake.captures, "feed_b"), "responses")
    polls, _ = history.title_history(c, lake.watches)
    return history.resolved_titles(polls, history.title_matches(c, lake.watches), lake.watches)


# ---------------------------------------------------------------- watches and stock

def active_watches_job(spark, root, as_of=DEFAULT_AS_OF):
    return filters.future_watches(_lake(spark, root).watches, as_of)


def product_keys_job(spark, root):
    return stock.product_keys(_lake(spark, root).watches)


def matched_variants_job(spark, root):
    lake = _lake(spark, root)
    v = feeds.product_variants(responses(lake.captures, "stock_proxy", "stock_direct"))
    return stock.matched_variants(v, lake.watches)


def stock_verdicts_job(spark, root):
    lake = _lake(spark, root)
    return stock.stock_verdicts(responses(lake.captures, *STOCK), lake.watches)


def best_source_job(spark, root):
    lake = _lake(spark, root)
    return stock.best_source(responses(lake.captures, *STOCK), lake.watches)


def due_requests_job(spark, root, as_of=DEFAULT_AS_OF):
    """Requests a collector must make on ``as_of``.

    Slot watches ask each future date of their owner's date list for each
    polled course; stock watches ask each variation site for their product;
    other active watches ask their kind on their target date.
    """
    lake = _lake(spark, root)
    w = lake.watches
    dates = cmd.watch_dates(lake.params, as_of).select("owner_id", "watch_date").distinct()
    polled = lake.courses.select("course").distinct()
    asked = F.explode(F.array(*[F.lit(c) for c in POLLED_COURSES])).alias("course")
    slots = (history.of_kind(w, "slots").select("watch_id", "owner_id", "kind")
             .join(dates, "owner_id")
             .select("watch_id", "kind", F.col("watch_date").alias("request_date"), asked)
             .join(polled, "course", "left_semi")
             .select("watch_id", "kind", "request_date", F.col("course").cast("string").alias("target")))
    keys = stock.product_keys(w).where(F.col("product_id").isNotNull() & F.col("color_code").isNotNull())
    sites = F.explode(F.array(*[F.lit(s) for s in stock.VARIATION_SITES]))
    shop = (keys.join(w.select("watch_id", "kind"), "watch_id")
            .select("watch_id", "kind", F.lit(None).cast("date").alias("request_date"),
                    sites.alias("target")))
    active = filters.future_watches(w, as_of).where(~F.col("kind").isin("slots", "stock"))
    other = (active.join(w.select("watch_id", "target_date"), "watch_id")
             .select("watch_id", "kind", F.col("target_date").alias("request_date"),
                     F.col("kind").alias("target")))
    return slots.unionByName(shop).unionByName(other)


# ---------------------------------------------------------------- polls and policies

def _history(spark, root, all_courses=False):
    """The polls and items tables of every watch, written once and read back."""
    lake = _lake(spark, root)
    polls, items = history.all_history(stage(responses(lake.captures), "responses"), lake.watches, lake.courses, all_courses)
    return lake, stage(polls, "polls"), stage(items, "items")


def poll_outcomes_job(spark, root):
    """The polls table, written to the checkpoint folder and read back."""
    _, polls, _ = _history(spark, root)
    return polls


def poll_snapshots_job(spark, root):
    """The snapshots table, written partitioned by poll date and read back."""
    _, polls, items = _history(spark, root)
    snaps = history.poll_snapshots(polls, items)
    path = work_dir(spark, "snapshots")
    # Range partitioning on (date, watch, time) keeps each task to a few date
    # folders while a busy day still splits across tasks.
    (snaps.withColumn("poll_date", F.to_date("poll_ts"))
     .repartitionByRange("poll_date", "watch_id", "poll_ts")
     .write.mode("overwrite").partitionBy("poll_date").parquet(path))
    return spark.read.parquet(path).select(*snaps.columns)


def appearances_job(spark, root):
    lake, polls, items = _history(spark, root)
    return changes.appearances(polls, items, lake.baselines)


def first_sightings_job(spark, root):
    lake, polls, items = _history(spark, root)
    return changes.first_sightings(polls, items, lake.baselines)


def sticky_digests_job(spark, root):
    lake, polls, items = _history(spark, root)
    return changes.sticky_digests(polls, items, lake.baselines)


def unseen_items_job(spark, root):
    lake, polls, items = _history(spark, root)
    return changes.unseen_items(polls, items, lake.baselines)


def changed_snapshots_job(spark, root):
    lake, polls, items = _history(spark, root)
    return changes.changed_snapshots(polls, items, lake.baselines)


def expire_baselines_job(spark, root, as_of=DEFAULT_AS_OF):
    return changes.expire_state(_lake(spark, root).baselines, as_of)


def availability_history_job(spark, root):
    """Every spell during which an item stayed available."""
    _, polls, items = _history(spark, root, all_courses=True)
    return spells.availability_history(polls, items)


def opening_lifetimes_job(spark, root):
    """Per watch kind, the share of items still available some minutes after they appeared."""
    lake, polls, items = _history(spark, root, all_courses=True)
    return spells.opening_lifetimes(spells.availability_history(polls, items), polls, lake.watches)


# ---------------------------------------------------------------- alerts

def board_alerts_job(spark, root):
    lake = _lake(spark, root)
    return alerts.board_alerts(lake.captures, lake.watches, lake.baselines)


def slot_alerts_job(spark, root):
    lake = _lake(spark, root)
    return alerts.slot_alerts(lake.captures, lake.watches, lake.courses, lake.baselines)


def slot_alerts_scoped_job(spark, root):
    lake = _lake(spark, root)
    return alerts.slot_alerts_scoped(lake.captures, lake.watches, lake.courses, lake.baselines)


def screen_alerts_job(spark, root):
    lake = _lake(spark, root)
    return alerts.screen_alerts(lake.captures, lake.watches, lake.baselines)


def title_alerts_job(spark, root):
    lake = _lake(spark, root)
    return alerts.title_alerts(lake.captures, lake.watches, lake.baselines)


def restock_alerts_job(spark, root):
    lake = _lake(spark, root)
    return alerts.restock_alerts(lake.captures, lake.watches, lake.baselines)


def alert_outbox_job(spark, root, batch_id: int = 0):
    """All alerts, landed as one outbox batch (rewriting only that batch) and read back."""
    lake = _lake(spark, root)
    outbox = alerts.alert_outbox(lake.captures, lake.watches, lake.courses, lake.baselines)
    path = work_dir(spark, "outbox")
    write_outbox(outbox, path, batch_id)
    return read_outbox(spark, path, batch_id).select(*alerts.ALERT_COLS)


def final_baselines_job(spark, root):
    """Baseline left by the whole history, written as a new state version and read back."""
    lake = _lake(spark, root)
    state = alerts.final_baselines(lake.captures, lake.watches, lake.courses, lake.baselines)
    path = work_dir(spark, "baselines")
    version = write_state(state, path)
    return read_state(spark, path, version=version)


def steered_alerts_job(spark, root, batch_id: int = 0):
    """All alerts with watches steered by chat, landed as one outbox batch and read back."""
    lake = _lake(spark, root)
    found = stage(responses(lake.captures), "responses")
    rows = steering.steered_alerts(found, lake.watches, lake.courses, lake.baselines, lake.commands, lake.offsets, lake.params)
    path = work_dir(spark, "steered_outbox")
    write_outbox(rows, path, batch_id)
    return spark.read.schema(rows.schema).parquet(f"{path}/batch_id={batch_id}")


def shared_openings_job(spark, root):
    """Tee times for every interested watch, as soon as any watch of the same page sees them."""
    lake = _lake(spark, root)
    return sharing.shared_openings(stage(responses(lake.captures, "slots"), "responses"), lake.watches, lake.courses, lake.baselines)


def silent_watches_job(spark, root):
    """Watches that never alerted, with the reason."""
    lake = _lake(spark, root)
    found = stage(responses(lake.captures), "responses")
    polls, items = history.all_history(found, lake.watches, lake.courses)
    outbox, _ = alerts.watch_responses(found, lake.watches, lake.courses, lake.baselines)
    return history.silent_watches(polls, items, lake.watches, outbox)


def extraction_loads_job(spark, root):
    """Load every landed response into a new store; returns what each load added."""
    lake = _lake(spark, root)
    store = work_dir(spark, "store")
    loads.load_waiting(spark, lake.captures, store)
    return loads.load_summary(spark, store, lake.courses)


def baseline_changes_job(spark, root):
    """Changes of the saved alert state by day, written to a new log and read back."""
    lake = _lake(spark, root)
    log = state_log.baseline_changes(stage(responses(lake.captures), "responses"), lake.watches, lake.courses, lake.baselines)
    path = work_dir(spark, "state_log")
    state_log.add_days(log, path)
    return spark.read.schema(log.schema).parquet(path).select(*state_log.LOG)


def alert_run(spark: SparkSession, captures: DataFrame, watches: DataFrame, courses: DataFrame,
              baselines: DataFrame, state_path: str, outbox_path: str, batch_id: int) -> DataFrame:
    """One incremental run of every watcher over newly landed ``captures``.

    Batch ids grow from run to run, and each run's state is the version of its batch
    id.  A run starts from the newest complete version of an earlier batch, or from
    ``baselines`` before the first.  It lands its alerts as outbox batch ``batch_id``
    first and publishes the next state second.  Running a batch again, whether it
    had ended or not, therefore gives the same alerts and the same state.
    """
    last = latest_version(spark, state_path, before=batch_id)
    saved = baselines if last is None else read_state(spark, state_path, version=last)
    outbox, state = alerts.run_watchers(captures, watches, courses, saved)
    write_outbox(outbox, outbox_path, batch_id)
    state.write.mode("overwrite").parquet(f"{state_path}/v={batch_id}")
    return read_outbox(spark, outbox_path, batch_id)


def alert_run_job(spark, root):
    """A first run over every landed capture, starting from the saved baselines."""
    lake = _lake(spark, root)
    return alert_run(spark, lake.captures, lake.watches, lake.courses, lake.baselines,
                     work_dir(spark, "state"), work_dir(spark, "outbox"), 0)


def _replies(spark, root):
    lake, unread, judged = _commands(spark, root)
    return lake, cmd.command_replies(unread, judged, lake.params)


def all_alerts_job(spark, root):
    """Watcher alerts and command replies, ordered for delivery per owner and run."""
    lake, replies = _replies(spark, root)
    outbox = stage(alerts.alert_outbox(lake.captures, lake.watches, lake.courses, lake.baselines), "outbox")
    return alerts.all_alerts(outbox, replies, lake.commands)


def alert_delivery_order_job(spark, root):
    """Delivery position of every alert and reply per owner and run."""
    return all_alerts_job(spark, root).select("owner_id", "run_ts", "delivery", "kind", "alert_id")


# ---------------------------------------------------------------- commands

def _commands(spark, root):
    lake = _lake(spark, root)
    unread = cmd.unread_commands(lake.commands, lake.offsets)
    judged = cmd.judge_writes(cmd.command_assignments(unread), lake.params)
    return lake, unread, judged


def unread_commands_job(spark, root):
    lake = _lake(spark, root)
    return cmd.unread_commands(lake.commands, lake.offsets)


def command_assignments_job(spark, root):
    lake = _lake(spark, root)
    return cmd.command_assignments(cmd.unread_commands(lake.commands, lake.offsets)).drop("typed_key")


def rejected_keys_job(spark, root):
    _, _, judged = _commands(spark, root)
    return cmd.rejected_keys(judged)


def next_offsets_job(spark, root):
    lake = _lake(spark, root)
    return cmd.next_offsets(lake.commands, lake.offsets)


def current_params_job(spark, root):
    lake, _, judged = _commands(spark, root)
    return cmd.current_params(judged, lake.params)


def change_summaries_job(spark, root):
    lake, _, judged = _commands(spark, root)
    return cmd.change_summaries(judged, lake.params)


def list_replies_job(spark, root):
    lake, unread, judged = _commands(spark, root)
    return cmd.list_replies(unread, judged, lake.params)


def command_replies_job(spark, root):
    lake, unread, judged = _commands(spark, root)
    return cmd.command_replies(unread, judged, lake.params)


def replay_commands(spark: SparkSession, commands: DataFrame, offsets: DataFrame, params: DataFrame,
                    state_path: str, outbox_path: str, batch_id: int) -> DataFrame:
    """Apply unread commands: land the replies, then publish parameters and offsets as one version.

    ``offsets`` and ``params`` count only before the first version; later runs start from
    the newest one.

    Replies go to outbox batch ``batch_id`` first; the new parameters and
    offsets are then published together, so a restart either sees both (and
    reads no message twice) or neither (and redoes the batch in place).
    """
    if latest_version(spark, state_path) is not None:
        params = read_version(spark, state_path, "params", schemas.PARAMS)
        offsets = read_version(spark, state_path, "offsets", schemas.OFFSETS)
    unread = cmd.unread_commands(commands, offsets)
    judged = stage(cmd.judge_writes(cmd.command_assignments(unread), params), "judged_writes")
    replies = cmd.command_replies(unread, judged, params)
    write_outbox(replies, outbox_path, batch_id)
    result = cmd.replay_params(judged, params)
    version = write_version(spark, state_path, {
        "params": result.select("owner_id", "key", "value"),
        "offsets": cmd.next_offsets(commands, offsets),
    })
    changed = read_version(spark, state_path, "params", schemas.PARAMS, version)
    return changed.join(result.select("owner_id", "key", "changed"), ["owner_id", "key"])


def replay_commands_job(spark, root):
    lake = _lake(spark, root)
    return replay_commands(spark, lake.commands, lake.offsets, lake.params,
                           work_dir(spark, "params"), work_dir(spark, "replies"), 0)


def command_runs_job(spark, root):
    """All daily runs of chat commands, from the saved parameters on."""
    lake = _lake(spark, root)
    outbox = work_dir(spark, "run_outbox")
    command_runs.catch_up(spark, lake.commands, lake.offsets, lake.params, work_dir(spark, "run_state"), outbox)
    return command_runs.run_results(spark, outbox)


def retarget_watches_job(spark, root, as_of=DEFAULT_AS_OF):
    """Dates and phrases of all watches after the unread commands."""
    lake, _, judged = _commands(spark, root)
    return cmd.retarget_watches(lake.watches, cmd.current_params(judged, lake.params), as_of)


def owner_activity_job(spark, root):
    lake = _lake(spark, root)
    return cmd.owner_activity(lake.commands, lake.offsets, lake.params)


def watch_dates_job(spark, root, as_of=DEFAULT_AS_OF):
    return cmd.watch_dates(_lake(spark, root).params, as_of)


# ---------------------------------------------------------------- cards

def card_state_rows_job(spark, root):
    return feeds.card_state_rows(_lake(spark, root).card_saves)


def flagged_payments_job(spark, root):
    lake = _lake(spark, root)
    return targets.flag_scheduled(lake.scheduled, feeds.card_state_rows(lake.card_saves))


def scheduled_totals_job(spark, root):
    lake = _lake(spark, root)
    flagged = targets.flag_scheduled(lake.scheduled, feeds.card_state_rows(lake.card_saves))
    return targets.scheduled_totals(lake.cards, flagged)


def card_progress_job(spark, root):
    lake = _lake(spark, root)
    return targets.card_progress(lake.cards, lake.scheduled, feeds.card_state_rows(lake.card_saves))


def clean_amounts_job(spark, root):
    return targets.clean_amounts(_lake(spark, root).card_events)


def events_since_reset_job(spark, root):
    return targets.events_since_reset(_lake(spark, root).card_events)


def latest_spend_job(spark, root):
    return targets.latest_spend(targets.events_since_reset(_lake(spark, root).card_events))


def toggled_off_job(spark, root):
    return targets.toggled_off(targets.events_since_reset(_lake(spark, root).card_events))


def replayed_card_state_job(spark, root):
    lake = _lake(spark, root)
    return targets.replayed_card_state(lake.cards, lake.card_events)


def card_progress_from_events_job(spark, root):
    """Progress after replaying every edit; the replayed card state is saved as a new version first."""
    lake = _lake(spark, root)
    path = work_dir(spark, "card_state")
    version = write_state(targets.replayed_card_state(lake.cards, lake.card_events), path)
    state = read_state(spark, path, schemas.CARD_STATE, version)
    return targets.card_progress(lake.cards, lake.scheduled, state)


def progress_statement_job(spark, root, as_of=DEFAULT_AS_OF):
    return targets.progress_statement(card_progress_job(spark, root), as_of)


def period_attainment_job(spark, root):
    lake = _lake(spark, root)
    return periods.period_attainment(lake.cards, lake.scheduled, lake.card_events)
