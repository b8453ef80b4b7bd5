"""Steps from saved state, and the delivery order of alerts and replies, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from snapwatch import jobs
from snapwatch.operators import changes
from snapwatch.plans import alerts

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_steps_from_saved_state(spark, folder):
    lake, polls, items = jobs._history(spark, str(data_dir() / folder))
    latest = {}
    for r in polls.where("ok").collect():
        key = r["watch_id"], r["scope"]
        latest[key] = max(latest.get(key, r["poll_ts"]), r["poll_ts"])
    known = defaultdict(set)
    for r in lake.baselines.collect():
        known[r["watch_id"], r["scope"]].add(r["item"])
    now = [r for r in items.collect() if latest.get((r["watch_id"], r["scope"])) == r["poll_ts"]]
    unseen = Counter((r["watch_id"], r["poll_ts"], r["scope"], r["pos"], r["item"]) for r in now if r["item"] not in known[r["watch_id"], r["scope"]])
    changed = {k[:3] for k in unseen}
    whole = Counter((r["watch_id"], r["poll_ts"], r["scope"], r["pos"], r["item"]) for r in now if (r["watch_id"], r["poll_ts"], r["scope"]) in changed)
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(changes.unseen_items(polls, items, lake.baselines)) == unseen != {}
    assert rows(changes.changed_snapshots(polls, items, lake.baselines)) == whole


def test_delivery_order_per_owner_and_run(spark):
    """Made-up alerts of one run in every kind, an alert of the next run, and replies to messages before both."""
    at = lambda minute: dt.datetime(2026, 3, 2, 9, minute)
    kinds = ["stock", "screens_a", "title", "screens_b", "slots", "board"]
    rows = [(f"{k}{w}{pos}", 1, w, k, at(6), dt.date(2026, 3, 9) if k == "slots" else None, pos, f"{k} {w} {pos}") for i, k in enumerate(kinds) for w in (20 - i, 40 - i) for pos in (1, 0)]
    rows += [("later", 1, 1, "board", at(10), None, 0, "later"), ("other", 2, 3, "stock", at(9), None, 0, "other")]
    outbox = spark.createDataFrame(rows, "alert_id string, owner_id long, watch_id long, kind string, poll_ts timestamp_ntz, scope date, pos int, message string")
    replies = spark.createDataFrame([(1, 0, 100, "list", "first"), (1, 1, 101, "summary", "second"), (1, 2, 102, "list", "third")], "owner_id long, ord int, update_id long, kind string, reply string")
    commands = spark.createDataFrame([(1, 100, "list/", at(0)), (1, 101, "x", at(4)), (1, 101, "x", at(4)), (1, 102, "list/", at(5))], "owner_id long, update_id long, text string, sent_ts timestamp_ntz")
    got = alerts.all_alerts(outbox, replies, commands).orderBy("owner_id", "run_ts", "delivery").collect()
    order = ["board", "slots", "screens_b", "title", "screens_a", "stock"]
    expected = ["first", "second"] + [r[7] for r in sorted((r for r in rows if r[4] == at(6)), key=lambda r: (order.index(r[3]), r[2], r[6]))]
    runs = defaultdict(list)
    for r in got:
        assert r["delivery"] == len(runs[r["owner_id"], r["run_ts"]])
        runs[r["owner_id"], r["run_ts"]].append(r["message"])
    assert dict(runs) == {(1, at(5)): expected, (1, at(10)): ["third", "later"], (2, at(5)): ["other"]}


def test_outbox_ids_are_unique_and_every_alert_is_delivered(spark):
    root = str(data_dir() / "sf0.001")
    outbox = jobs.alert_outbox_job(spark, root).collect()
    assert len({r["alert_id"] for r in outbox}) == len(outbox) > 0
    every = jobs.all_alerts_job(spark, root).collect()
    assert {r["alert_id"] for r in every if r["kind"] != "reply"} == {r["alert_id"] for r in outbox}
    assert sum(r["kind"] == "reply" for r in every) == jobs.command_replies_job(spark, root).count()
