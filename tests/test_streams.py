"""Streams equal their batch jobs whatever the arrival order, with repeats, across a restart.

Each test lands a stored table as files in an adversarial order: the newer
half first, then the older half (so whole polls and message runs arrive
late), then the newer half again as repeated copies.  The stream runs over the
first two files, stops, and restarts from its checkpoint for the third.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapwatch import jobs, schemas, streaming
from snapwatch.sources.tables import Lake

from conftest import data_dir

FOLDER = "odd"


def _chunks(df, order_col):
    """Newer half, older half, newer half again."""
    cut = df.select(F.percentile_approx(F.unix_micros(F.col(order_col).cast("timestamp")), 0.5)).first()[0]
    newer = df.where(F.unix_micros(F.col(order_col).cast("timestamp")) > cut)
    older = df.where(F.unix_micros(F.col(order_col).cast("timestamp")) <= cut)
    return [newer, older, newer]


def _run(spark, tmp_path, table, order_col, start):
    """Land the chunks and run the stream twice on one checkpoint; returns the output folder."""
    root = str(data_dir() / FOLDER)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = _chunks(Lake(spark, root).__getattr__(table), order_col)
    for wave in (parts[:2], parts[2:]):
        for p in wave:
            p.coalesce(1).write.mode("append").parquet(landing)
        source = (spark.readStream.schema(schemas.TABLES[table])
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        start(source, out, os.path.join(out, "_checkpoint")).awaitTermination()
    return root, out


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_params_stream_equals_replay(spark, tmp_path):
    def start(source, out, ckpt):
        lake = Lake(spark, str(data_dir() / FOLDER))
        return streaming.start_params_stream(spark, source, lake.offsets, lake.params, out, ckpt)

    root, out = _run(spark, tmp_path, "commands", "sent_ts", start)
    cols = ["owner_id", "key", "value"]
    assert _rows(streaming.published_params(spark, out), cols) == _rows(jobs.replay_commands_job(spark, root), cols)
    assert (_rows(streaming.published_offsets(spark, out), ["owner_id", "last_id"])
            == _rows(jobs.next_offsets_job(spark, root), ["owner_id", "last_id"]))
    # The repeated messages of the last file are not answered again.
    answers = streaming.emitted_replies(spark, out).where("kind != 'summary'")
    assert set(_rows(answers, ["owner_id", "update_id", "kind"]).values()) == {1}


def test_card_stream_equals_replay(spark, tmp_path):
    def start(source, out, ckpt):
        lake = Lake(spark, str(data_dir() / FOLDER))
        return streaming.start_progress_stream(spark, source, lake.cards, lake.scheduled, out, ckpt)

    root, out = _run(spark, tmp_path, "card_events", "event_ts", start)
    cols = ["owner_id", "card_id", "target", "used", "scheduled", "total", "remaining", "progress", "done"]
    got = _rows(streaming.emitted_progress(spark, out), cols)
    want = _rows(jobs.card_progress_from_events_job(spark, root), cols)
    assert got and all(want[k] >= n for k, n in got.items())
    # Every known card with an edit (or whose owner reset) was emitted.
    lake = Lake(spark, root)
    events = lake.card_events
    direct = events.where("op != 'reset'").select("owner_id", "card_id")
    reset = lake.cards.join(events.where("op = 'reset'").select("owner_id"), "owner_id").select("owner_id", "card_id")
    touched = direct.unionByName(reset).join(lake.cards, ["owner_id", "card_id"], "left_semi").distinct()
    assert sum(got.values()) == touched.count()
