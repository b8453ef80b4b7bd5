"""Linking documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

A text is reduced to its distinct shingle hashes.  Texts with equal sets form a
class and count once.  From there:

1. Two similar classes share one of their smallest hashes.  Each class is filed
   under its ``0.2 * n + 1`` smallest ones, which misses nothing, or under the 24
   smallest, where the chance to miss a link is 0.2 ** 24, about 2e-17.
2. In large groups nearly every member resembles one central member.  Each class
   is compared with the most central one it shares hashes with.  This settles
   most links with one comparison per class.
3. Classes that still lie in different components but share a hash meet in an
   R-tree.  The shingles are dealt to 64 groups, and a class is the point of its
   counts per group.  Two sets have at most the sum of the smaller counts in
   common.  The same sum with the upper corner of a box bounds all sets inside,
   so whole boxes are passed over.  Each group has four parts, whose counts bound
   the pairs that are left more closely.  Pairs within both bounds are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows
from snapwatch.llm.hashing import as_bytes, distinct, mix, shingles, words
from snapwatch.llm.links import components
from snapwatch.sources.state import stage

#: Most hashes a class is filed under, groups of shingles and their parts, and members of one tree.
FILED, GROUPS, PARTS, BLOCK = 24, 64, 4, 2000


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text in ascending order."""
    return distinct(shingles(words(as_bytes(text))[0]))


def similar(common, n, m):
    """Whether ``common`` shared elements of sets of ``n`` and ``m`` make 0.8 of the union."""
    return 100 * common >= 80 * (n + m - common)


class CountTree:
    """R-tree over points of counts: leaves of near points, boxes by upper corner and range of set sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, fan: int = 8):
        order, todo = [], [np.arange(len(sizes))]
        while todo:
            part = todo.pop()
            if len(part) <= fan:
                order.append(part)
                continue
            own = counts[part]
            axis = int((own.max(0) - own.min(0)).argmax())
            part = part[own[:, axis].argsort(kind="stable")]
            half = -(-len(part) // (2 * fan)) * fan
            todo += [part[half:], part[:half]]
        self.order, self.fan = np.concatenate(order), fan
        high, low, top = counts[self.order], sizes[self.order], sizes[self.order]
        self.levels = [(high, low, top)]
        while len(low) > fan:
            cuts = np.arange(0, len(low), fan)
            high, low, top = np.maximum.reduceat(high, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(top, cuts)
            self.levels.append((high, low, top))

    def search(self, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, point number) whose bound allows them to be similar."""
        high, _, _ = self.levels[-1]
        asked, at = (x.ravel() for x in np.indices((len(sizes), len(high))))
        for k in range(len(self.levels) - 1, -1, -1):
            high, low, top = self.levels[k]
            n = sizes[asked]
            fits = (10 * top[at] >= 8 * n) & (8 * low[at] <= 10 * n)
            asked, at = asked[fits], at[fits]
            keep = np.concatenate([
                similar(np.minimum(counts[asked[i:i + 65536]], high[at[i:i + 65536]]).sum(1), sizes[asked[i:i + 65536]], low[at[i:i + 65536]])
                for i in range(0, len(at), 65536)] or [np.zeros(0, bool)])
            asked, at = asked[keep], at[keep]
            if k:
                width = len(self.levels[k - 1][1])
                at = (at[:, None] * self.fan + np.arange(self.fan)).ravel()
                asked = np.repeat(asked, self.fan)
                asked, at = asked[at < width], at[at < width]
        return asked, self.order[at]


def _features(docs: DataFrame, key: str, text: str) -> DataFrame:
    def make():
        def describe(doc, body):
            s = shingle_set(body)
            if len(s):
                prints = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (mix(s), mix(~s))]
                counts = np.bincount((mix(s) >> np.uint64(56)).astype(np.int64), minlength=GROUPS * PARTS).astype("<i4")
                yield doc, len(s), *prints, s[:min(FILED, len(s) // 5 + 1)].view(np.int64), counts.tobytes()
            else:
                yield doc, 0, 0, 0, [], b""

        return describe

    return map_rows(docs.select(key, text), make,
                    "doc_id long, n long, print1 long, print2 long, filed array<long>, counts binary")


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids in ``texts`` (id, text) whose whole texts are similar."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))

    def make():
        last = {}

        def compare(a, b, text_a, text_b):
            sets = []
            for ident, body in ((a, text_a), (b, text_b)):
                sets.append(last[ident] if ident in last else shingle_set(body))
            last.clear()
            last.update({a: sets[0], b: sets[1]})
            common = len(np.intersect1d(*sets, assume_unique=True))
            if similar(common, len(sets[0]), len(sets[1])):
                yield a, b

        return compare

    return map_rows(both.select("a", "b", "text_a", "text_b"), make, "a long, b long")


def _central_pairs(filed: DataFrame) -> DataFrame:
    """Each class of ``filed`` (hash, id) with the most central class among those it shares most hashes with."""
    weight = filed.groupBy("id").agg(F.sum("holders").alias("weight"))
    centre = (filed.join(weight, "id").groupBy("hash")
              .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
              .select("hash", (-F.col("top.id")).alias("centre")))
    votes = filed.join(centre, "hash").where("id != centre").groupBy("id", "centre").count()
    best = votes.groupBy("id").agg(F.max(F.struct("count", (-F.col("centre")).alias("centre"))).alias("top"))
    return best.select(F.col("id").alias("a"), (-F.col("top.centre")).alias("b"))


def _tree_pairs(rows: DataFrame) -> DataFrame:
    """Pairs in different components that the R-trees let pass.

    ``rows`` are (hash, holders, id, component, n, counts).  A hash with more than
    ``BLOCK`` holders is cut into blocks, and every two of its blocks meet in one task.
    """
    blocks = F.ceil(F.col("holders") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.xxhash64("hash", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
        (F.col("own") <= F.col("other")).alias("first"), (F.col("own") == F.col("other")).alias("same"),
        "id", "component", "n", "counts")

    def pairs(group):
        first, same, ids, comps, sizes, counts = (np.array(x) for x in zip(*group, strict=True))
        if (comps == comps[0]).all():
            return []
        points = np.frombuffer(b"".join(x[5] for x in group), "<i4").reshape(len(ids), -1)
        left, right = (np.arange(len(ids)),) * 2 if same[0] else (np.flatnonzero(first), np.flatnonzero(~first))
        if not len(left) or not len(right):
            return []
        groups = points.reshape(len(ids), GROUPS, PARTS).sum(2)
        tree = CountTree(groups[right], sizes[right])
        out = set()
        for i in range(0, len(left), 256):
            part = left[i:i + 256]
            asked, found = tree.search(groups[part], sizes[part])
            a, b = part[asked], right[found]
            a, b = a[comps[a] != comps[b]], b[comps[a] != comps[b]]
            near = np.concatenate([similar(np.minimum(points[a[k:k + 8192]], points[b[k:k + 8192]]).sum(1), sizes[a[k:k + 8192]], sizes[b[k:k + 8192]])
                                    for k in range(0, len(a), 8192)] or [np.zeros(0, bool)])
            a, b = ids[a[near]], ids[b[near]]
            out.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist(), strict=True))
        return sorted(out)

    def run(batches):
        """Rows come bucket by bucket."""
        at, group = None, []
        for batch in batches:
            out = []
            for bucket, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if bucket != at:
                    out += pairs(group) if len(group) > 1 else []
                    at, group = bucket, []
                group.append(row)
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})
        out = pairs(group) if len(group) > 1 else []
        yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_shingles, class_id, component_id).

    Words lie between ASCII white space, with A-Z lower-cased.  A text of fewer
    than five words is one shingle; an empty, blank or null text has none and is
    linked with nothing.  ``class_id`` is the smallest id with the same shingles,
    ``component_id`` the smallest id reachable over links.  Ids are integers; rows
    that repeat an id need equal texts.  Other columns are ignored.
    """
    features = stage(_features(docs, key, text), "shingle_sets")
    same = ["print1", "print2", "n"]
    classes = stage(features.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.first("filed").alias("filed"), F.first("counts").alias("counts")), "classes")

    filed = classes.select("id", F.explode("filed").alias("hash"))
    shared = filed.groupBy("hash").agg(F.count("*").alias("holders")).where("holders > 1")
    filed = stage(filed.join(shared, "hash"), "shared_hashes")
    candidates = filed.select(F.col("id").alias("c")).distinct()
    texts = stage(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                  .join(candidates, F.col("id") == F.col("c"), "left_semi").dropDuplicates(["id"]), "similar_texts")

    links = stage(verify(_central_pairs(filed), texts), "links")
    joined = components(links)
    labelled = filed.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_hashes = labelled.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = labelled.join(open_hashes.select("hash"), "hash").join(classes.select("id", "n", "counts"), "id")
    more = verify(_tree_pairs(rest.select("hash", "holders", "id", "component", "n", "counts")), texts)
    joined = components(links.union(more))

    named = classes.join(joined, "id", "left").select(*same, F.col("id").alias("class_id"), F.coalesce("component", "id").alias("component_id"))
    return features.join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
