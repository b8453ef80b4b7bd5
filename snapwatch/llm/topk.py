"""Exact nearest rows by inner product, with one KD-tree per shard of the vectors.

Vectors are dealt to shards of bounded size by a hash of their id.  A task builds
the tree of a shard and streams queries past it.  Every query first searches one
shard.  The score of its kth result there goes along to all other shards, where
it closes most boxes unopened.
"""

from __future__ import annotations

import heapq
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and per leaf of its tree.
SHARD, LEAF = 8192, 128


class Tree:
    """KD-tree over integer vectors: median splits on the widest axis, tight bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.parts: tuple[Tree, ...] = ()
        widest = int((self.high - self.low).argmax())
        if len(ids) <= LEAF or self.high[widest] == self.low[widest]:
            self.ids, self.vectors = ids, vectors
            return
        order = vectors[:, widest].argsort(kind="stable")
        half = len(ids) // 2
        self.parts = tuple(Tree(ids[part], vectors[part]) for part in (order[:half], order[half:]))

    def search(self, own: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
        """The best (score, id) pairs, larger scores and then smaller ids first.

        Boxes are opened in the order of the largest score that any point in them
        could have.  The search ends when that falls below the kth score found, or
        below ``least``, the kth score known from elsewhere.  ``own`` is left out.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        best: list[tuple[int, int]] = []
        count = itertools.count()
        heap = [(0, next(count), self)]
        while heap:
            bound, _, node = heapq.heappop(heap)
            if least is not None and node is not self and -bound < least:
                break
            if node.parts:
                for part in node.parts:
                    heapq.heappush(heap, (-int(up @ part.high + down @ part.low), next(count), part))
                continue
            scores = node.vectors @ query
            good = node.ids != own
            if least is not None:
                good &= scores >= least
            if good.any():
                best += zip(scores[good].tolist(), node.ids[good].tolist(), strict=True)
                best = heapq.nsmallest(k, best, key=lambda x: (-x[0], x[1]))
                if len(best) == k:
                    least = best[-1][0] if least is None else max(least, best[-1][0])
        return best


def _rows(batch: pa.RecordBatch):
    """(shard, is a query, id, least, vector) per row of a batch."""
    shard, query, ids, least, vectors = batch.columns
    ends = np.cumsum(vectors.value_lengths().to_numpy())
    parts = np.split(vectors.flatten().to_numpy(), ends[:-1]) if len(ends) else []
    return zip(shard.to_pylist(), query.to_pylist(), ids.to_pylist(), least.to_pylist(), parts, strict=True)


def _search(k: int):
    fields = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        """Rows come by shard, its vectors before the queries."""
        at, held, trees = None, {}, {}
        for batch in batches:
            out = []
            for shard, is_query, vec, least, vector in _rows(batch):
                if shard != at:
                    at, held, trees = shard, {}, {}
                if not is_query:
                    held.setdefault(len(vector), []).append((vec, vector))
                    continue
                for size in list(held):  # the first query of this shard
                    ids, vectors = zip(*held.pop(size), strict=True)
                    trees[size] = Tree(np.array(ids), np.array(vectors, np.int64))
                if len(vector) in trees:
                    out += [(vec, other, score) for score, other in trees[len(vector)].search(vec, vector, k, least)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=fields)

    return run


def nearest(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", embedding: str = "embedding",
            scale: int = 256, shard_rows: int = SHARD) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: (query_id, rank, vec_id, score).

    Components become ``floor(scale * x)``, so scores are exact integers.  The
    queries are the rows for which the column ``is_query`` holds.  Equal scores go
    to the smaller id.  A query's own id is no candidate; with fewer than ``k``
    others, all are returned.  Vectors that are null or empty, or hold a null, NaN
    or infinite component, take no part.  Only vectors of one length are compared.
    """
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(usable & (F.size(embedding) > 0) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), is_query.alias("query"), scaled.alias("vector"))
    shards = max(1, -(-rows.count() // shard_rows))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    none = F.lit(None).cast("long")
    points = rows.select(home.alias("shard"), F.lit(False).alias("query"), "id", none.alias("least"), "vector")
    queries = rows.where("query").select("id", "vector")

    def searched(asked: DataFrame) -> DataFrame:
        both = points.unionByName(asked.withColumn("query", F.lit(True)))
        return (both.repartition(shards, "shard").sortWithinPartitions("shard", "query")
                .select("shard", "query", "id", "least", "vector")
                .mapInArrow(_search(k), "query_id long, vec_id long, score long"))

    first = searched(queries.select(home.alias("shard"), "id", none.alias("least"), "vector"))
    known = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("least")).withColumnRenamed("query_id", "id")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)
    rest = searched(queries.join(known, "id", "left").select(F.explode(others).alias("shard"), "id", "least", "vector"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
