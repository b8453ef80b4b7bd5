"""Command replay on a worked example, and the block-wise per-owner windows against one big window."""

import datetime as dt
from collections import Counter

import pytest

from snapwatch.operators import commands as cmd

from conftest import data_dir

KEYS = cmd.PARAM_KEYS
SENT = dt.datetime(2026, 3, 5, 9, 0)

# A made-up chat log of one owner whose saved offset is 100.
LOG = [
    (100, "upd/mxdt/20260401"),
    (101, "updmega/Alpha/20260310"),
    (102, "list/"),
    (103, "upd/MXDT/20260311"),
    (104, "upd/nope/1"),
    (105, "list"),
    (106, "upda/A/B/20260312"),
    (107, "updememdt/20260306,20260307"),
    (108, None),
]


def _tables(spark):
    commands = spark.createDataFrame([(1, u, t, SENT) for u, t in LOG],
                                     "owner_id bigint, update_id bigint, text string, sent_ts timestamp_ntz")
    offsets = spark.createDataFrame([(1, 100)], "owner_id bigint, last_id bigint")
    params = spark.createDataFrame([(1, k, "old") for k in KEYS], "owner_id bigint, key string, value string")
    return commands, offsets, params


def test_replay_example(spark):
    commands, offsets, params = _tables(spark)
    unread = cmd.unread_commands(commands, offsets)
    assert sorted(r["update_id"] for r in unread.collect()) == [101, 102, 103, 104, 105, 106, 107]
    judged = cmd.judge_writes(cmd.command_assignments(unread), params)
    values = {r["key"]: r["value"] for r in cmd.current_params(judged, params).collect()}
    assert values == {"megat": "Alpha", "megatdt": "20260310", "mxdt": "20260311", "cgvmxdt": "old",
                      "ememdt": "20260306,20260307", "emejoindt": "old"}
    assert [tuple(r) for r in cmd.next_offsets(commands, offsets).collect()] == [(1, 108)]

    replies = cmd.command_replies(unread, judged, params).orderBy("ord").collect()
    assert [(r["ord"], r["update_id"], r["kind"]) for r in replies] == [
        (0, 102, "list"), (1, 104, "reject"), (2, 107, "summary")]
    assert replies[1]["reply"] == "no key found : nope"
    assert "mxdt:20260310" in replies[0]["reply"] and "megat:Alpha" in replies[0]["reply"]
    summary = replies[2]["reply"].split(cmd.SUMMARY_SEP)
    assert [p.split(":", 1)[0] for p in summary] == KEYS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_block_windows_equal_one_window(spark, folder, monkeypatch):
    """Tiny id blocks (many block boundaries per owner) give the same replies as huge ones."""
    from snapwatch.sources.tables import Lake
    lake = Lake(spark, str(data_dir() / folder))
    unread = cmd.unread_commands(lake.commands, lake.offsets)
    judged = cmd.judge_writes(cmd.command_assignments(unread), lake.params)

    def replies():
        return Counter(tuple(r) for r in cmd.command_replies(unread, judged, lake.params).collect())

    monkeypatch.setattr(cmd, "ID_BLOCK", 1 << 62)
    whole = replies()
    monkeypatch.setattr(cmd, "ID_BLOCK", 3)
    assert replies() == whole


def test_watch_dates(spark):
    # Made-up slot-date lists: an empty first element disables the whole list.
    params = spark.createDataFrame([(1, "ememdt", "20260306,20260307,2026-03-08,20260309"),
                                    (2, "ememdt", ",20260310"), (3, "megat", "Alpha")],
                                   "owner_id bigint, key string, value string")
    got = sorted((r["owner_id"], r["watch_date"]) for r in cmd.watch_dates(params, dt.date(2026, 3, 6)).collect())
    assert got == [(1, dt.date(2026, 3, 7)), (1, dt.date(2026, 3, 9))]


def test_a_restart_applies_no_message_twice(spark, tmp_path):
    from snapwatch import jobs
    commands, offsets, params = _tables(spark)
    state, outbox = str(tmp_path / "state"), str(tmp_path / "outbox")
    run = lambda log, batch: {(r["key"], r["value"], r["changed"]) for r in jobs.replay_commands(spark, log, offsets, params, state, outbox, batch).collect()}
    early = commands.where("update_id <= 103")
    first = run(early, 0)
    assert ("mxdt", "20260311", True) in first
    again = run(early, 0)
    assert {x[:2] for x in again} == {x[:2] for x in first} and not any(changed for *_, changed in again)
    replies = lambda: sorted((r["batch_id"], r["update_id"]) for r in spark.read.parquet(outbox).collect())
    assert replies() == [(0, 102), (0, 103)]
    assert ("ememdt", "20260306,20260307", True) in run(commands, 1)
    assert replies() == [(0, 102), (0, 103), (1, 104), (1, 107)]
