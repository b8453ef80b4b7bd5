"""Silent watches against counting each watch's polls one by one."""

from collections import defaultdict

import pytest

from snapwatch import jobs
from snapwatch.plans import history

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_watch_alerts_or_has_a_reason(spark, folder):
    root = str(data_dir() / folder)
    lake, polls, items = jobs._history(spark, root)
    alerted = {r["watch_id"] for r in jobs.alert_outbox_job(spark, root).select("watch_id").collect()}
    full = {(r["watch_id"], r["poll_ts"], r["scope"]) for r in items.collect()}
    of = defaultdict(list)
    for r in polls.collect():
        of[r["watch_id"]].append(r)
    want = {}
    for w in lake.watches.collect():
        if w["watch_id"] in alerted:
            continue
        own = of[w["watch_id"]]
        active = [r for r in own if 7 <= r["poll_ts"].hour <= 21 and (w["kind"] == "stock" or (w["target_date"] and r["poll_ts"].date() < w["target_date"]))]
        ok = [r for r in active if r["ok"]]
        some = [r for r in ok if (r["watch_id"], r["poll_ts"], r["scope"]) in full]
        reason = "not_polled" if not own else "inactive" if not active else "failing" if not ok else "nothing_new" if some else "no_match"
        want[w["watch_id"]] = w["owner_id"], w["kind"], reason, len(own), len(ok), max((r["poll_ts"] for r in ok), default=None)
    got = jobs.silent_watches_job(spark, root).collect()
    assert {r["watch_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


def test_reasons_of_made_up_watches(spark):
    import datetime as dt
    w = spark.createDataFrame([(i, 1, "board", dt.date(2026, 3, 9)) for i in range(6)], "watch_id long, owner_id long, kind string, target_date date")
    at = lambda h: dt.datetime(2026, 3, 2, h)
    polls = spark.createDataFrame([(1, at(23), None, True), (2, at(9), None, False), (3, at(9), None, True), (4, at(9), None, True), (5, at(9), None, True)],
                                  "watch_id long, poll_ts timestamp_ntz, scope date, ok boolean")
    items = spark.createDataFrame([(4, at(9), None, "x"), (5, at(9), None, "x")], "watch_id long, poll_ts timestamp_ntz, scope date, item string")
    got = history.silent_watches(polls, items, w, w.where("watch_id = 5")).collect()
    assert {r["watch_id"]: r["reason"] for r in got} == {0: "not_polled", 1: "inactive", 2: "failing", 3: "no_match", 4: "nothing_new"}
