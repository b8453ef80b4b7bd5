"""Steered alerts: parameters looked up poll by poll, and agreement with the plain alert jobs."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snapwatch import jobs
from snapwatch.operators import commands as cmd
from snapwatch.plans import alerts, steering
from snapwatch.sources.responses import responses
from snapwatch.sources.tables import Lake

from conftest import data_dir


def real_date(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isascii() and text.isdigit() else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polls_count_by_the_parameters_of_their_time(spark, folder):
    lake = Lake(spark, str(data_dir() / folder))
    judged = cmd.judge_writes(cmd.command_assignments(cmd.unread_commands(lake.commands, lake.offsets)), lake.params).where("accepted")
    sent = lake.commands.select("update_id", F.col("sent_ts").alias("ts")).distinct()
    writes = judged.join(sent, "update_id").select("owner_id", "key", "ts", "update_id", "ord", "value")
    log = defaultdict(list)
    for r in writes.collect():
        log[r["owner_id"], r["key"]].append((r["ts"], r["update_id"], r["ord"], r["value"]))
    saved = {(r["owner_id"], r["key"].lower()): r["value"] for r in lake.params.collect()}

    def value(owner, key, ts):
        known = [w for w in log[owner, key] if w[0] <= ts]
        return max(known, key=lambda w: w[1:3])[3] if known else saved.get((owner, key))

    watches = {r["watch_id"]: r for r in lake.watches.collect()}
    _, polls, _ = jobs._history(spark, str(data_dir() / folder))
    want = set()
    for r in polls.collect():
        w = watches.get(r["watch_id"])
        if w is None or not 7 <= r["poll_ts"].hour <= 21:
            continue
        phrase = None
        if w["kind"] != "stock":
            text = value(w["owner_id"], cmd.DATE_KEYS[w["kind"]], r["poll_ts"]) or ""
            dates = [real_date(x) for x in (([] if text.startswith(",") else text.split(",")) if w["kind"] == "slots" else [text])]
            date = r["scope"] if w["kind"] == "slots" else dates[0] if w["kind"] == "board" else w["target_date"]
            phrase = value(w["owner_id"], "megat", r["poll_ts"]) if w["kind"] == "title" else None
            if date is None or date not in dates or date <= r["poll_ts"].date() or (w["kind"] == "title" and phrase is None):
                continue
        want.add((r["watch_id"], r["poll_ts"], r["scope"], phrase))
    got = steering.steered_polls(polls, lake.watches, writes, lake.params).collect()
    assert {(r["watch_id"], r["poll_ts"], r["scope"], r["phrase"]) for r in got} == want and len(got) == len(want)


def test_watches_steered_to_their_own_dates_alert_as_usual(spark):
    """Made-up parameters that say what the watches say: the alerts are those of the plain jobs."""
    lake = Lake(spark, str(data_dir() / "sf0.01"))
    one = lake.watches.where("kind in ('title', 'screens_b', 'stock', 'board')").withColumn("owner_id", F.col("watch_id"))
    keys = {k: v for k, v in cmd.DATE_KEYS.items() if k != "slots"}
    dated = one.where("kind != 'stock' and target_date is not null").select("owner_id", F.create_map(*[F.lit(x) for kv in keys.items() for x in kv])[F.col("kind")].alias("key"), F.date_format("target_date", "yyyyMMdd").alias("value"))
    params = dated.unionByName(one.where("kind = 'title'").select("owner_id", F.lit("megat").alias("key"), F.col("phrase").alias("value")))
    found = responses(lake.captures.join(one.select("watch_id"), "watch_id", "left_semi").select(*lake.captures.columns))
    got = steering.steered_alerts(found, one, lake.courses, lake.baselines, lake.commands.where("false"), lake.offsets, params)
    want = alerts.watch_responses(found, one, lake.courses, lake.baselines)[0]
    cols = ["watch_id", "owner_id", "kind", "poll_ts", "scope", "message"]
    rows = lambda df: Counter(tuple(r) for r in df.select(*cols).collect())
    assert rows(got) == rows(want) and len(rows(want)) > 20
