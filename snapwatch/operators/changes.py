"""Snapshot change detection under the four state policies.

Inputs are the normalised poll history:

* ``polls``     (watch_id, poll_ts, scope, ok): one row per poll and scope;
* ``items``     (watch_id, poll_ts, scope, pos, item): the snapshot of each ok
  poll, ``pos`` being the 0-based position in source order, repeats kept;
* ``baselines`` (watch_id, scope, item): state saved before the history.

``scope`` is null except for slot watches, so every join on it is null-safe.
The heavy relation (``items``) is only ever shuffled on keys that include the
poll time or the item text, never on the watch alone, so one very busy watch
spreads over many tasks.  Windows run on ``polls`` (one row per poll).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.operators import sticky

POLL = ["watch_id", "poll_ts", "scope"]


def _same(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def neighbours(df: DataFrame, keys: list[str], ts: str = "poll_ts") -> DataFrame:
    """Add ``prev_ts`` and ``next_ts``: the previous and next ``ts`` among rows with the same ``keys``.

    Windows run per key and day, and a per-key window over one summary row
    per day (its first and last time) carries the neighbour across days, so
    a key with a very long history is spread over many tasks.
    """
    day = F.to_date(ts)
    d = df.withColumn("_day", day)
    in_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    d = (d.withColumn("_prev", F.lag(ts).over(in_day))
         .withColumn("_next", F.lead(ts).over(in_day)))
    days = d.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       F.col("_day").alias("_kday"),
                       F.lag("_last").over(across).alias("_day_prev"),
                       F.lead("_first").over(across).alias("_day_next"))
    cond = d["_day"] == days["_kday"]
    for i, k in enumerate(keys):
        cond = cond & d[k].eqNullSafe(days[f"_k{i}"])
    joined = d.join(days, cond, "inner")
    return joined.select(*df.columns,
                         F.coalesce("_prev", "_day_prev").alias("prev_ts"),
                         F.coalesce("_next", "_day_next").alias("next_ts"))


def ok_polls(polls: DataFrame) -> DataFrame:
    """Ok polls with the poll time of the previous and next ok poll of the same watch and scope."""
    return neighbours(polls.where(F.col("ok")).select(*POLL), ["watch_id", "scope"])


def ok_items(polls: DataFrame, items: DataFrame) -> DataFrame:
    """Items of ok polls only, with ``prev_ts``/``next_ts`` of their poll."""
    okp = ok_polls(polls)
    return items.join(okp, _same(items, okp, POLL), "inner").select(
        items["watch_id"], items["poll_ts"], items["scope"], "pos", "item", "prev_ts", "next_ts")


def appearances(polls: DataFrame, items: DataFrame, baselines: DataFrame) -> DataFrame:
    """Replace policy: item occurrences absent from the previous ok poll of the same watch and scope.

    The first ok poll compares with the baselines of that watch and scope;
    failed polls are skipped; an empty ok poll resets the comparison set to
    empty.  Repeated items each appear.  Each poll's items are re-keyed to the
    next ok poll and removed with one anti join on (watch, scope, poll, item).
    """
    cur = ok_items(polls, items)
    carried = cur.where(F.col("next_ts").isNotNull()).select(
        "watch_id", F.col("next_ts").alias("poll_ts"), "scope", "item")
    firsts = ok_polls(polls).where(F.col("prev_ts").isNull()).select(*POLL)
    seeded = firsts.join(baselines, _same(firsts, baselines, ["watch_id", "scope"]), "inner").select(
        firsts["watch_id"], firsts["poll_ts"], firsts["scope"], baselines["item"])
    known = carried.unionByName(seeded).dropDuplicates()
    keys = ["watch_id", "poll_ts", "scope", "item"]
    return cur.join(known, _same(cur, known, keys), "left_anti").select(*POLL, "pos", "item")


def first_sightings(polls: DataFrame, items: DataFrame, baselines: DataFrame) -> DataFrame:
    """First-seen policy: occurrences from the earliest ok poll of the watch holding the item.

    Items whose text the watch's baselines hold (any scope) never appear.  The
    earliest poll per (watch, item) is a partial aggregate, so an item present
    in every poll of a busy watch is combined map-side before the shuffle.
    """
    cur = ok_items(polls, items).select(*POLL, "pos", "item")
    first = cur.groupBy("watch_id", "item").agg(F.min(F.struct("poll_ts", "scope")).alias("f"))
    first = first.select("watch_id", "item", F.col("f.poll_ts").alias("poll_ts"),
                         F.col("f.scope").alias("scope"))
    hit = cur.join(first, _same(cur, first, ["watch_id", "item", "poll_ts", "scope"]), "left_semi")
    known = baselines.select("watch_id", "item").distinct()
    return hit.join(known, ["watch_id", "item"], "left_anti").select(*POLL, "pos", "item")


def snapshot_arrays(items: DataFrame) -> DataFrame:
    """One row per poll with its items as an array in source order (bounded by one poll)."""
    return items.groupBy(*POLL).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "item"))), lambda s: s["item"])
        .alias("items"))


def sticky_digests(polls: DataFrame, items: DataFrame, baselines: DataFrame) -> DataFrame:
    """Sticky policy: ok polls holding an item absent from the last poll that fired.

    After an ok poll the baseline always contains that poll's snapshot (it
    either fired and became the baseline, or was covered by it), so only polls
    with an appearance under the replace policy can fire.  Which of them fire
    is worked out in parallel per item, per day and per watch (see
    ``snapwatch.operators.sticky``); the fired polls come back with their
    snapshot in source order.
    """
    cand = appearances(polls, items, baselines).select(*POLL).distinct()
    seen = ok_items(polls, items).select(*POLL, "item")
    fired = sticky.fired_polls(seen, cand, baselines.select("watch_id", "scope", "item"))
    return snapshot_arrays(_semi(items, fired)).select("watch_id", "poll_ts", "scope", "items")


def _semi(items: DataFrame, keys: DataFrame) -> DataFrame:
    return items.join(keys, _same(items, keys, POLL), "left_semi")


def latest_ok(polls: DataFrame) -> DataFrame:
    """The latest ok poll of each watch and scope."""
    return polls.where(F.col("ok")).groupBy("watch_id", "scope").agg(F.max("poll_ts").alias("poll_ts"))


def unseen_items(polls: DataFrame, items: DataFrame, baselines: DataFrame) -> DataFrame:
    """Occurrences in each watch's latest ok snapshot (per scope) missing from its baseline."""
    latest = _semi(items, latest_ok(polls).select(*POLL))
    known = baselines.select("watch_id", "scope", "item").dropDuplicates()
    return latest.join(known, _same(latest, known, ["watch_id", "scope", "item"]), "left_anti") \
        .select(*POLL, "pos", "item")


def changed_snapshots(polls: DataFrame, items: DataFrame, baselines: DataFrame) -> DataFrame:
    """One sticky step: the whole latest snapshot of each watch that holds an unseen item."""
    hit = unseen_items(polls, items, baselines).select(*POLL).distinct()
    return _semi(items, hit).select(*POLL, "pos", "item")


def expire_state(state: DataFrame, as_of) -> DataFrame:
    """Drop dated state rows not strictly after ``as_of``; undated rows stay."""
    return state.where(F.col("scope").isNull() | (F.col("scope") > F.lit(as_of).cast("date")))
