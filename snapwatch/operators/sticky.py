"""The sticky policy as a parallel computation.

A poll *fires* when it holds an item missing from the last poll that fired
(the saved baseline counts as a poll that fired before all others).  That is
a recurrence, but it has a closed form that splits into independent pieces:

* Let ``m(e)`` be the earliest "previous sighting" among the items of poll
  ``e``: for each item, the time of the latest earlier ok poll (or the
  baseline) holding it, or *never*.  Then the first poll after a fired poll
  ``f`` that fires is the first ``e > f`` with ``m(e) < f``: some item of
  ``e`` was last seen before ``f``, so ``f`` lacks it; and any earlier such
  poll would have fired first.
* Only polls with an item missing from their previous ok poll can satisfy
  this, so only those (the replace-policy candidates) are kept.

The candidates of each watch and scope are cut into day chunks.  Within a
chunk, "the next poll to fire after ``e``" is found for every candidate at
once, and with it the last chunk poll a chain entering at ``e`` reaches.  A
chunk is entered at the first candidate whose ``m`` lies before the entry
state, so only the candidates where the running minimum of ``m`` drops can
be entry points; each chunk reports just those.  A short fold per watch and
scope over those few rows per day resolves the state entering every chunk,
and a second pass per chunk walks the fired chain from its entry point.

``m`` comes from a window per (watch, scope, item) over that item's
sightings, chunks are bounded by a day of polls, and the fold sees a handful
of rows per day, so a very busy watch is spread over many tasks.
"""

from __future__ import annotations

import bisect
import datetime as dt
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POLL = ["watch_id", "poll_ts", "scope"]

# Sentinel times before any real poll: an item never seen, and the saved
# baseline as the poll that fired first.
NEVER = dt.datetime(1900, 1, 1)
SEED = dt.datetime(1900, 1, 2)

_CHUNK_KEY = ["watch_id", "scope", "day"]
_ENTRIES = "watch_id bigint, scope date, day date, rec_ts timestamp_ntz, rec_m timestamp_ntz, exit_ts timestamp_ntz"
_STARTS = "watch_id bigint, scope date, day date, start_ts timestamp_ntz"
_FIRED = "watch_id bigint, scope date, poll_ts timestamp_ntz"


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _local_next(ts: list, m: list) -> list:
    """For each candidate i, the first j > i in the chunk with m[j] < ts[i], else None.

    Candidate j answers every i from the first with ts[i] > m[j] up to j - 1;
    visiting j in order and filling only unanswered i (skipping answered runs
    with a next-free pointer) gives each i its smallest j.
    """
    n = len(ts)
    nxt: list = [None] * n
    free = list(range(n + 1))

    def find(i):
        while free[i] != i:
            free[i] = free[free[i]]
            i = free[i]
        return i

    for j in range(n):
        i = find(bisect.bisect_right(ts, m[j]))
        while i < j:
            nxt[i] = j
            free[i] = i + 1
            i = find(i + 1)
    return nxt


def _entries(key, rows):
    """Entry points of one chunk: where the running minimum of ``m`` drops, with the chain's last poll."""
    ts = [r[0] for r in rows]
    m = [r[1] for r in rows]
    nxt = _local_next(ts, m)
    last = list(range(len(ts)))
    for i in range(len(ts) - 1, -1, -1):
        if nxt[i] is not None:
            last[i] = last[nxt[i]]
    out, low = [], None
    for i in range(len(ts)):
        if low is None or m[i] < low:
            low = m[i]
            out.append((*key, ts[i], m[i], ts[last[i]]))
    return out


def _starts(key, rows):
    """Walk one watch and scope's chunk entries in time order: where each chunk's fired chain starts."""
    state = pd.Timestamp(SEED)
    out, day, taken = [], None, False
    for d, rec_ts, rec_m, exit_ts in rows:
        if d != day:
            day, taken = d, False
        if not taken and rec_m < state:
            out.append((*key, d, rec_ts))
            state, taken = exit_ts, True
    return out


def _chain(key, rows):
    """The fired polls of one chunk: from its start, follow the next poll to fire while in the chunk."""
    ts = [r[0] for r in rows]
    nxt = _local_next(ts, [r[1] for r in rows])
    i = ts.index(rows[0][2])
    out = []
    while i is not None:
        out.append((key[0], key[1], ts[i]))
        i = nxt[i]
    return out


_KINDS = {"bigint": "int64", "timestamp_ntz": "datetime64[us]"}


def _grouped(df: DataFrame, keys: list[str], order: list[str], fn, schema: str) -> DataFrame:
    """Apply ``fn(key, rows)`` to every group of ``keys`` with its rows sorted by ``order``.

    Rows are hashed on the keys and sorted within partitions, then streamed
    through one Python pass per partition: memory is one group at a time,
    and there is no per-group framework overhead.
    """
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [_KINDS.get(f.split()[1], "object") for f in schema.split(", ")]
    cols = keys + order

    def frame(out):
        return pd.DataFrame({n: pd.Series([r[i] for r in out], dtype=k)
                             for i, (n, k) in enumerate(zip(names, kinds))})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows = None, []
        for b in batches:
            out = []
            for rec in zip(*(b[c] for c in cols)):
                k = rec[:len(keys)]
                if k != key:
                    if rows:
                        out.extend(fn(key, rows))
                    key, rows = k, []
                rows.append(rec[len(keys):])
            yield frame(out)
        if rows:
            yield frame(fn(key, rows))

    return (df.repartition(*keys).sortWithinPartitions(*cols).select(*cols)
            .mapInPandas(run, schema))


def fired_polls(ok_items: DataFrame, candidates: DataFrame, baselines: DataFrame) -> DataFrame:
    """Polls that fire under the sticky policy: (watch_id, scope, poll_ts).

    ``ok_items`` (watch_id, poll_ts, scope, item) holds every item of every ok
    poll; ``candidates`` (watch_id, poll_ts, scope) the ok polls with an item
    missing from their previous ok poll; ``baselines`` (watch_id, scope, item)
    the saved state per watch and scope.
    """
    seen = ok_items.select(*POLL, "item").distinct().unionByName(
        baselines.select("watch_id", _ts(SEED).alias("poll_ts"), "scope", "item").distinct())
    by_item = Window.partitionBy("watch_id", "scope", "item").orderBy("poll_ts")
    prev = seen.withColumn("prev_seen", F.coalesce(F.lag("poll_ts").over(by_item), _ts(NEVER)))
    cond = ((prev["watch_id"] == candidates["watch_id"]) & (prev["poll_ts"] == candidates["poll_ts"])
            & prev["scope"].eqNullSafe(candidates["scope"]))
    m = (prev.join(candidates, cond, "left_semi")
         .groupBy(*POLL).agg(F.min("prev_seen").alias("m"))
         .withColumn("day", F.to_date("poll_ts")))

    entries = _grouped(m, _CHUNK_KEY, ["poll_ts", "m"], _entries, _ENTRIES)
    starts = _grouped(entries, ["watch_id", "scope"], ["day", "rec_ts", "rec_m", "exit_ts"], _starts, _STARTS)
    cond = ((m["watch_id"] == starts["watch_id"]) & m["scope"].eqNullSafe(starts["scope"])
            & (m["day"] == starts["day"]))
    chunks = m.join(starts, cond, "inner").select(m["watch_id"], m["scope"], m["day"], "poll_ts", "m", "start_ts")
    return _grouped(chunks, _CHUNK_KEY, ["poll_ts", "m", "start_ts"], _chain, _FIRED)
