"""The four state policies: a worked example by hand, and a brute-force fold over the real history."""

import datetime as dt
from collections import Counter

import pytest

from snapwatch import jobs
from snapwatch.operators import changes

from conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 8, 0)
W = 7


def _history(spark, snapshots):
    """Polls and items of one watch from ``[(items or None for a failed poll), ...]``, 5 minutes apart."""
    polls, items = [], []
    for i, snap in enumerate(snapshots):
        ts = T0 + dt.timedelta(minutes=5 * i)
        polls.append((W, ts, None, snap is not None, None if snap is not None else "http_error"))
        for pos, item in enumerate(snap or []):
            items.append((W, ts, None, pos, item))
    p = spark.createDataFrame(polls, "watch_id bigint, poll_ts timestamp_ntz, scope date, ok boolean, reason string")
    it = spark.createDataFrame(items, "watch_id bigint, poll_ts timestamp_ntz, scope date, pos int, item string")
    return p, it


def _no_baselines(spark):
    return spark.createDataFrame([], "watch_id bigint, scope date, item string")


# Snapshots of one watch: poll 4 failed, poll 6 was ok and empty.
EXAMPLE = [["a", "b"], ["a"], ["a", "b"], None, ["a", "b"], [], ["b", "c", "c"], ["a"]]


def _by_poll(rows):
    out = Counter()
    for r in rows:
        out[(int((r["poll_ts"] - T0).total_seconds() // 300) + 1, r["item"])] += 1
    return out


def test_replace_example(spark):
    p, i = _history(spark, EXAMPLE)
    got = _by_poll(changes.appearances(p, i, _no_baselines(spark)).collect())
    assert got == Counter({(1, "a"): 1, (1, "b"): 1, (3, "b"): 1, (7, "b"): 1, (7, "c"): 2, (8, "a"): 1})


def test_first_seen_example(spark):
    p, i = _history(spark, EXAMPLE)
    got = _by_poll(changes.first_sightings(p, i, _no_baselines(spark)).collect())
    assert got == Counter({(1, "a"): 1, (1, "b"): 1, (7, "c"): 2})


def test_sticky_example(spark):
    p, i = _history(spark, EXAMPLE)
    fired = changes.sticky_digests(p, i, _no_baselines(spark)).collect()
    got = {int((r["poll_ts"] - T0).total_seconds() // 300) + 1: list(r["items"]) for r in fired}
    assert got == {1: ["a", "b"], 7: ["b", "c", "c"], 8: ["a"]}


def test_baseline_silences_first_poll(spark):
    p, i = _history(spark, [["a", "b"], ["b"]])
    base = spark.createDataFrame([(W, None, "a"), (W, None, "a")], "watch_id bigint, scope date, item string")
    assert _by_poll(changes.appearances(p, i, base).collect()) == Counter({(1, "b"): 1})
    assert _by_poll(changes.first_sightings(p, i, base).collect()) == Counter({(1, "b"): 1})
    assert len(changes.sticky_digests(p, i, base).collect()) == 1


def _fold(polls, items, baselines):
    """Brute force: walk each watch and scope's ok polls in time order, one at a time."""
    snaps = {}
    for r in items:
        snaps.setdefault((r["watch_id"], r["scope"], r["poll_ts"]), []).append((r["pos"], r["item"]))
    base = {}
    for r in baselines:
        base.setdefault((r["watch_id"], r["scope"]), []).append(r["item"])
    seen_any_scope = {}
    for r in baselines:
        seen_any_scope.setdefault(r["watch_id"], set()).add(r["item"])
    runs = {}
    for r in polls:
        if r["ok"]:
            runs.setdefault((r["watch_id"], r["scope"]), []).append(r["poll_ts"])
    replace, sticky, first = Counter(), set(), Counter()
    first_poll = {}
    for (w, sc), times in runs.items():
        prev = set(base.get((w, sc), []))
        fired = set(base.get((w, sc), []))
        for ts in sorted(times):
            snap = [x for _, x in sorted(snaps.get((w, sc, ts), []))]
            for x in snap:
                if x not in prev:
                    replace[(w, ts, sc, x)] += 1
            prev = set(snap)
            if any(x not in fired for x in snap):
                sticky.add((w, ts, sc))
                fired = set(snap)
            for x in snap:
                k = (w, x)
                if k not in first_poll or (ts, sc or dt.date.min) < first_poll[k][:2]:
                    first_poll[k] = (ts, sc or dt.date.min, sc)
    for r in items:
        k = (r["watch_id"], r["item"])
        ts, _, sc = first_poll[k] if k in first_poll else (None, None, None)
        okp = (r["watch_id"], r["scope"]) in runs and r["poll_ts"] in runs[(r["watch_id"], r["scope"])]
        if okp and r["poll_ts"] == ts and r["scope"] == sc and r["item"] not in seen_any_scope.get(r["watch_id"], set()):
            first[(r["watch_id"], r["poll_ts"], r["scope"], r["item"])] += 1
    return replace, sticky, first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_policies_equal_brute_force(spark, folder):
    lake, polls, items = jobs._history(spark, str(data_dir() / folder))
    base_rows = lake.baselines.collect()
    replace, sticky, first = _fold(polls.collect(), items.collect(), base_rows)
    got_replace = Counter((r["watch_id"], r["poll_ts"], r["scope"], r["item"])
                          for r in changes.appearances(polls, items, lake.baselines).collect())
    got_sticky = {(r["watch_id"], r["poll_ts"], r["scope"])
                  for r in changes.sticky_digests(polls, items, lake.baselines).collect()}
    got_first = Counter((r["watch_id"], r["poll_ts"], r["scope"], r["item"])
                        for r in changes.first_sightings(polls, items, lake.baselines).collect())
    assert got_replace == replace
    assert got_sticky == sticky
    assert got_first == first


def _final_state(kind_polls, kind_items, baselines, policy):
    """Brute force: the baseline each watch leaves after its whole gated history."""
    snaps = {}
    for r in kind_items:
        snaps.setdefault((r["watch_id"], r["scope"], r["poll_ts"]), []).append((r["pos"], r["item"]))
    ok = {}
    for r in kind_polls:
        if r["ok"]:
            ok.setdefault((r["watch_id"], r["scope"]), []).append(r["poll_ts"])
    base = {}
    for r in baselines:
        base.setdefault(r["watch_id"], []).append((r["scope"], r["item"]))
    watches = {r["watch_id"] for r in kind_polls}
    out = Counter()
    for w in watches | {b for b in base if b in watches}:
        rows = base.get(w, [])
        if policy == "replace":
            runs = [(sc, ts) for (ww, sc), tss in ok.items() if ww == w for ts in tss]
            if runs:
                sc, ts = max(runs, key=lambda x: x[1])
                rows = [(sc, x) for _, x in sorted(snaps.get((w, sc, ts), []))]
        elif policy == "sticky":
            fired_rows = None
            for (ww, sc), tss in ok.items():
                if ww != w:
                    continue
                last = {x for s, x in base.get(w, []) if s == sc}
                for ts in sorted(tss):
                    snap = [x for _, x in sorted(snaps.get((w, sc, ts), []))]
                    if any(x not in last for x in snap):
                        last = set(snap)
                        fired_rows = [(sc, x) for x in snap]
            if fired_rows is not None:
                rows = fired_rows
        else:
            seen = {x for _, x in base.get(w, [])}
            first = {}
            for (ww, sc), tss in ok.items():
                if ww != w:
                    continue
                for ts in tss:
                    for _, x in snaps.get((w, sc, ts), []):
                        if x not in seen and (x not in first or (ts, sc) < first[x]):
                            first[x] = (ts, sc)
            if any(ww == w for ww, _ in ok):
                rows = sorted(set(rows), key=str)
            rows = rows + [(sc, x) for x, (_, sc) in first.items()]
        for sc, x in rows:
            out[(w, sc, x)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_baselines_equal_brute_force(spark, folder):
    from snapwatch.plans import alerts
    from snapwatch.sources.responses import responses
    from snapwatch.sources.tables import Lake

    lake = Lake(spark, str(data_dir() / folder))
    c = responses(lake.captures)
    sources = [(alerts.board_source(c, lake.watches), "replace"),
               (alerts.stock_source(c, lake.watches), "replace"),
               (alerts.screen_source(c, lake.watches), "sticky"),
               (alerts.title_source(c, lake.watches), "sticky"),
               (alerts.slot_source(c, lake.watches, lake.courses, False), "first")]
    base_rows = lake.baselines.collect()
    want = Counter()
    for (polls, items), policy in sources:
        want += _final_state(polls.collect(), items.collect(), base_rows, policy)
    # Watches with no poll of their kind keep their rows as they are.
    polled = {r["watch_id"] for (polls, _), _ in sources for r in polls.select("watch_id").distinct().collect()}
    for r in base_rows:
        if r["watch_id"] not in polled:
            want[(r["watch_id"], r["scope"], r["item"])] += 1
    got = Counter(tuple(r) for r in alerts.final_baselines(lake.captures, lake.watches, lake.courses,
                                                           lake.baselines).collect())
    assert got == want


def test_poll_snapshots_hold_each_polls_items(spark):
    from snapwatch.plans import history
    lake, polls, items = jobs._history(spark, str(data_dir() / "odd"))
    snaps = {}
    for r in items.collect():
        snaps.setdefault((r["watch_id"], r["poll_ts"], r["scope"]), []).append((r["pos"], r["item"]))
    for r in history.poll_snapshots(polls, items).collect():
        key = (r["watch_id"], r["poll_ts"], r["scope"])
        if not r["ok"]:
            assert r["items"] is None
        else:
            assert list(r["items"]) == [x for _, x in sorted(snaps.get(key, []))]


def test_sticky_random_histories_equal_brute_force(spark):
    """Made-up histories over several days: small item alphabet, repeats, failed and empty polls."""
    import random
    rng = random.Random(7)
    polls, items, base = [], [], []
    for w in range(1, 7):
        scope = dt.date(2026, 4, w) if w % 2 else None
        for x in rng.sample("abcdef", rng.randint(0, 3)):
            base.append((w, scope, x))
        for i in range(80):
            ts = T0 + dt.timedelta(hours=3 * i + w)
            if rng.random() < 0.1:
                polls.append((w, ts, scope, False, "http_error"))
                continue
            polls.append((w, ts, scope, True, None))
            snap = [rng.choice("abcdefg") for _ in range(rng.randint(0, 4))]
            for pos, x in enumerate(snap):
                items.append((w, ts, scope, pos, x))
    p = spark.createDataFrame(polls, "watch_id bigint, poll_ts timestamp_ntz, scope date, ok boolean, reason string")
    it = spark.createDataFrame(items, "watch_id bigint, poll_ts timestamp_ntz, scope date, pos int, item string")
    b = spark.createDataFrame(base, "watch_id bigint, scope date, item string")
    _, sticky, _ = _fold(p.collect(), it.collect(), b.collect())
    got = {(r["watch_id"], r["poll_ts"], r["scope"]) for r in changes.sticky_digests(p, it, b).collect()}
    assert got == sticky and len(sticky) > 20


def test_neighbours_across_days_and_gaps(spark):
    """Previous and next poll per watch and scope, with empty days between and a null scope."""
    times = [dt.datetime(2026, 3, d, h) for d, h in [(1, 8), (1, 9), (4, 7), (9, 23), (10, 0), (10, 1)]]
    rows = [(1, t, None) for t in times] + [(2, t, dt.date(2026, 4, 1)) for t in times[:3]]
    df = spark.createDataFrame(rows, "watch_id bigint, poll_ts timestamp_ntz, scope date")
    got = {(r["watch_id"], r["poll_ts"]): (r["prev_ts"], r["next_ts"])
           for r in changes.neighbours(df, ["watch_id", "scope"]).collect()}
    for w, ts in ((1, times), (2, times[:3])):
        for i, t in enumerate(ts):
            want = (ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)
            assert got[(w, t)] == want
