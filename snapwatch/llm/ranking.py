"""Ranking documents for queries by the terms they share, with hashed max-sketches.

A term counts for more the fewer documents hold it, the more often it stands in the
document and the shorter that document is.  Scoring every document for every query
exactly would look up every term of every query everywhere.  Instead:

1. Each document gets a sketch.  Its terms are hashed to places, and a place keeps the
   largest number of occurrences among its terms.  The same pass counts documents,
   terms, and how many documents hold each term of the queries.
2. All terms of all queries are looked up in a sketch at once.  A place never says less
   than the term's own number, so the sums are upper bounds of the scores.
3. For each query, documents are scored exactly by descending bound, until the next
   bound lies under the worst of the best scores so far.

Tasks keep the best of their own documents, and a window picks from those.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapwatch.sources.state import stage

#: Turns A-Z into a-z and every ASCII character but letters and digits into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Places of a sketch for each distinct term of its document, at least.
ROOM = 4

#: The largest count a place holds; it stands for any number from there on.
MANY = 255

#: Documents bounded together, and characters of their text.
DOCS, CHARS = 2048, 1 << 25


def terms(text: bytes | None) -> list[bytes]:
    """Stretches of letters, digits and non-ASCII characters in UTF-8 text, with A-Z lower-cased."""
    return (text or b"").translate(FOLD).split()


def sketch(counts: Counter) -> bytes:
    """The largest count at each hashed place; the number of places is a power of two."""
    size = 1 << (ROOM * len(counts)).bit_length()
    places = bytearray(size)
    for term, n in counts.items():
        at = crc32(term) & size - 1
        if n > places[at]:
            places[at] = min(n, MANY)
    return bytes(places)


def impact(n, length_part: int):
    """What ``n`` occurrences count for, in millionths, in a document of that length part."""
    return 1_000_000_000 * n // (1000 * n + 12 * length_part)


class Queries:
    """The terms of a bounded set of queries, laid out for lookups in sketches."""

    def __init__(self, ids: list, texts: list[list[bytes]]):
        self.ids = ids
        wanted = [Counter(t) for t in texts]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
        self.hashes = np.array([crc32(t) for t in self.vocabulary], np.int64)
        self.parts = [(list(w), np.array([self.vocabulary[t] for t in w]), np.array(list(w.values()), np.int64)) for w in wanted]
        self.starts = np.cumsum([0] + [len(w) for w in wanted[:-1]])
        self.entries = np.concatenate([p[1] for p in self.parts])
        self.weights = np.zeros(0, np.int64)

    def weigh(self, held: dict[int, int], documents: int) -> None:
        """Set the weight of every term from the number of documents that hold it."""
        of_term = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                            for i in range(len(self.vocabulary))], np.int64)
        self.parts = [(t, at, of_term[at] * n) for t, at, n in self.parts]
        self.weights = np.concatenate([p[2] for p in self.parts])

    def bounds(self, places: bytes, length_part: int) -> np.ndarray:
        """No document with this sketch scores more for the queries than these numbers."""
        have = np.frombuffer(places, np.uint8)[self.hashes & len(places) - 1]
        worth = impact(np.arange(MANY + 1, dtype=np.int64), length_part)
        worth[MANY] = 1_000_000
        return np.add.reduceat(worth[have][self.entries] * self.weights, self.starts)

    def score(self, query: int, counts: Counter, length_part: int) -> int:
        words, _, weights = self.parts[query]
        return sum(int(w) * impact(counts[t], length_part) for t, w in zip(words, weights, strict=True) if t in counts)


def _sketched(queries: Queries):
    """Rows per document, then per task how many of its documents hold each term of the queries."""
    def run(batches):
        held: Counter = Counter()
        known = queries.vocabulary.keys()
        for batch in batches:
            for i in range(0, batch.num_rows, DOCS):
                part = batch.slice(i, DOCS)
                out: list[list] = [[], []]
                for body in part.column(1):
                    words = terms(body.as_py())
                    counts = Counter(words)
                    held.update(known & counts.keys())
                    out[0].append(len(words))
                    out[1].append(sketch(counts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(out[0], pa.int64()), pa.array(out[1], pa.binary()), pa.nulls(part.num_rows, pa.int32()), pa.nulls(part.num_rows, pa.int64())],
                    names=["doc_id", "body", "n_terms", "places", "term", "docs"])
        n = len(held)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
             pa.array([queries.vocabulary[t] for t in held], pa.int32()), pa.array(list(held.values()), pa.int64())],
            names=["doc_id", "body", "n_terms", "places", "term", "docs"])

    return run


def _best(queries: Queries, top: int, documents: int, total: int, id_type):
    """The best ``top`` documents of a task for every query."""
    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        least = np.ones(len(queries.ids), np.int64)

        def settle(block):
            bounds = np.stack([queries.bounds(places, part) for _, _, part, places in block])
            counted: dict[int, Counter] = {}
            for q in np.flatnonzero((bounds >= least).any(0)):
                own = bounds[:, q]
                near = np.flatnonzero(own >= least[q])
                for d in near[np.argsort(-own[near], kind="stable")]:
                    if own[d] < least[q]:
                        break
                    doc, body, part, _ = block[d]
                    if d not in counted:
                        counted[d] = Counter(terms(body))
                    score = queries.score(q, counted[d], part)
                    if score >= least[q]:
                        insort(best[q], (-score, doc))
                        del best[q][top:]
                        if len(best[q]) == top:
                            least[q] = -best[q][-1][0]

        block, size = [], 0
        for batch in batches:
            for doc, body, n, places in zip(*batch.columns, strict=True):
                body = body.as_py()
                block.append((doc.as_py(), body, 100 - 25 + 25 * n.as_py() * documents // total, places.as_py()))
                size += len(body)
                if len(block) == DOCS or size >= CHARS:
                    settle(block)
                    block, size = [], 0
        if block:
            settle(block)
        rows = [(ident, doc, -score) for ident, own in zip(queries.ids, best, strict=True) for score, doc in own]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), pa.int64()), strict=True)],
                                         names=["item", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", block: int = 1 << 20) -> DataFrame:
    """The ``top`` documents for every item: (item_key, rank, key, score), the best with rank 1.

    Only scores above 0 count; equal scores go to the smaller document id.  Items are
    taken ``block`` characters at a time, each time with two passes over the documents,
    so that the queries that tasks hold stay small.  Rows that repeat an item's id are
    one item with the terms of all its different texts.  Null and empty texts hold no
    terms and appear in no result.  Document ids are integers; documents without one
    count in the statistics but are not ranked, and repeated rows are ranked once each.
    Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("binary").alias("body"))
    kind = items.schema["item"].dataType
    id_type, schema = to_arrow_type(kind), f"item {kind.simpleString()}, doc_id long, score long"
    chars = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = chars // block + 1
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).groupBy("item").agg(F.collect_set("body").alias("bodies")).collect()
        split = [(r["item"], [t for body in r["bodies"] for t in terms(bytes(body))]) for r in own]
        split = [x for x in split if x[1]]
        if not split:
            continue
        queries = Queries(*map(list, zip(*split, strict=True)))
        index = stage(docs.mapInArrow(_sketched(queries), "doc_id long, body binary, n_terms long, places binary, term int, docs long"), "sketches")
        documents, total = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            continue
        queries.weigh({r["term"]: r["n"] for r in index.where("term is not null").groupBy("term").agg(F.sum("docs").alias("n")).collect()}, documents)
        best = index.where("n_terms > 0 and doc_id is not null").select("doc_id", "body", "n_terms", "places").mapInArrow(
            _best(queries, top, documents, total, id_type), schema)
        found = found.union(best if blocks == 1 else stage(best, "ranked"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_key), "rank", F.col("doc_id").alias(key), "score"))
