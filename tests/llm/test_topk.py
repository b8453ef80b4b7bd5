"""Nearest vectors against scoring every pair, on vectors made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from snapwatch.llm import topk


def test_nearest_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(900)]
    rows[10] = (10, None)
    rows[11] = (11, [1.0, None, 0.0, 0.0, 0.0, 0.0])
    rows[12] = (12, [math.nan] * 6)
    rows[13] = (13, [math.inf] * 6)
    rows[14] = (14, [])
    rows[20] = (20, [1.0, 2.0])
    rows[21] = (21, [1.0, 2.5])
    for i in range(100, 160):
        rows[i] = (i, rows[100][1])
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in topk.nearest(table, F.col("vec_id") % 10 == 0, shard_rows=150).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v and all(
        x is not None and math.isfinite(x) for x in v)}
    for i in range(0, 900, 10):
        if i in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[i], v)), j) for j, v in usable.items() if j != i and len(v) == len(usable[i]))
            assert sorted(got[i]) == [(k + 1, j, -s) for k, (s, j) in enumerate(scores[:5])]
        else:
            assert i not in got
    assert topk.nearest(table.where("false"), F.lit(True)).count() == 0
