"""Spells of availability against a walk over every poll, on made-up and stored histories."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapwatch import jobs
from snapwatch.operators import spells

from conftest import data_dir

POLLS = "watch_id bigint, poll_ts timestamp_ntz, scope date, ok boolean, reason string"
ITEMS = "watch_id bigint, poll_ts timestamp_ntz, scope date, pos int, item string"


def walk(polls, items):
    """Spells of each watch and scope, found by walking its ok polls in time order."""
    held = defaultdict(set)
    for r in items:
        held[r["watch_id"], r["scope"], r["poll_ts"]].add(r["item"])
    times = defaultdict(list)
    for r in polls:
        if r["ok"]:
            times[r["watch_id"], r["scope"]].append(r["poll_ts"])
    out = []
    for (w, scope), order in times.items():
        running = {}
        for ts in sorted(order):
            now = held[w, scope, ts]
            out += [(w, scope, x, first, last, ts, n) for x, (first, last, n) in running.items() if x not in now]
            running = {x: (running[x][0], ts, running[x][2] + 1) if x in running else (ts, ts, 1) for x in now}
        out += [(w, scope, x, first, last, None, n) for x, (first, last, n) in running.items()]
    return sorted(out, key=str)


def made_up(spark):
    """Histories of several days with failed and empty polls, repeated items, days without polls and a flickering item."""
    rng = random.Random(9)
    polls, items = [], []
    for w in range(1, 6):
        for scope in ([None] if w % 2 else [dt.date(2026, 4, 1), dt.date(2026, 4, 2)]):
            for i in range(150):
                ts = dt.datetime(2026, 3, 1, 7) + dt.timedelta(hours=rng.choice((1, 5)) * i)
                if any(p[:3] == (w, ts, scope) for p in polls):
                    continue
                ok = rng.random() > 0.1
                polls.append((w, ts, scope, ok, None))
                if ok:
                    snap = ["always"] + ["odd"] * (i % 2) + [x for x in "abc" if rng.random() < 0.7] + ["a"] * (w == 3)
                    items += [(w, ts, scope, pos, x) for pos, x in enumerate(snap if rng.random() > 0.03 else [])]
    return spark.createDataFrame(polls, POLLS), spark.createDataFrame(items, ITEMS)


def test_made_up_histories(spark):
    polls, items = made_up(spark)
    got = sorted((tuple(r) for r in spells.availability_history(polls, items).collect()), key=str)
    assert got == walk(polls.collect(), items.collect()) and len(got) > 300
    assert spells.availability_history(polls.where("false"), items).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_history_and_lifetimes(spark, folder):
    lake, polls, items = jobs._history(spark, str(data_dir() / folder), all_courses=True)
    found = spells.availability_history(polls, items)
    want = walk(polls.collect(), items.where(F.col("item").isNotNull()).collect())
    assert sorted((tuple(r) for r in found.collect()), key=str) == want

    first = {(r["watch_id"], r["scope"]): r["t"] for r in polls.where("ok").groupBy("watch_id", "scope").agg(F.min("poll_ts").alias("t")).collect()}
    kinds = {r["watch_id"]: r["kind"] for r in lake.watches.collect()}
    lengths = defaultdict(list)
    for w, scope, _, a, b, gone, _ in want:
        if a > first[w, scope]:
            lengths[kinds[w]].append((int(((gone or b) - a).total_seconds() // 60), gone is not None))
    expected = {}
    for kind, own in lengths.items():
        share = 1.0
        for m in sorted({m for m, ended in own if ended}):
            at_risk, ended = sum(x >= m for x, _ in own), sum(x == m and e for x, e in own)
            share *= 1 - ended / at_risk
            expected[kind, m] = at_risk, ended, share
    got = {(r["kind"], r["minutes"]): (r["at_risk"], r["ended"], r["still_open"]) for r in spells.opening_lifetimes(found, polls, lake.watches).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-9 for k, v in expected.items())
