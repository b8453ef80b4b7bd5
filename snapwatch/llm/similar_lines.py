"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles.  It repeats an earlier line if their
Jaccard similarity is at least 0.8.  A line's shingles are put in one global order,
rare ones first.  Two similar lines then share one of their first ``0.2 * n + 1``
shingles, and each line is filed under those alone.  Lines that meet are compared
only if their sizes, and what is left of both behind the place where they meet,
still allow the similarity; the comparison itself counts whole sets.

Rarity comes from counts of hashed shingles over all lines.  The table of counts
has a fixed size, and any order is exact as long as all tasks use the same one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.llm.hashing import mix, shingles, words
from snapwatch.sources.state import stage

BINS = 1 << 16

#: Bytes of text whose lines are handled at once, unless one text is longer.
BLOCK = 1 << 20


def line_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash) of the shingles of some texts, and the place of each text's first line.

    Places number the lines of all texts from 0.  Shingles come line by line but for
    those of short lines, which come last.  Blank lines have none.
    """
    parts = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    hashes, starts, _ = words(data)
    feeds = np.flatnonzero(data == 10)
    line = np.searchsorted(feeds, starts)
    whole = np.flatnonzero(line[4:] == line[:-4])
    lines, out = [line[whole]], [shingles(hashes)[whole] if len(hashes) > 4 else hashes[:0]]
    firsts = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(firsts, append=len(line))
    for n in range(1, 5):
        short = firsts[sizes == n]
        lines.append(line[short])
        out.append(shingles(hashes[short[:, None] + np.arange(n)].T, n)[0] if len(short) else hashes[:0])
    begins = np.searchsorted(feeds, np.cumsum([0, *[len(x) + 1 for x in parts[:-1]]]))
    return np.concatenate(lines), np.concatenate(out), begins


def _sets(places: np.ndarray, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes by place, then key, without repeats in a line."""
    order = np.argsort(keys)
    # Numpy sorts short integers in linear time.
    order = order[np.argsort(places[order].astype(np.min_scalar_type(places.max())), kind="stable")]
    places, hashes = places[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (places[1:] != places[:-1])
    return places[new], hashes[new]


def _blocks(batches):
    """Columns of the incoming rows as lists, with about ``BLOCK`` characters of text (the last column) each."""
    rows, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            rows.append([c[i].as_py() for c in batch.columns])
            size += len(rows[-1][-1] or "")
            if size >= BLOCK:
                yield list(zip(*rows, strict=True))
                rows, size = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _bin(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(48)).astype(np.int64)


def shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often the shingles of each of the 65,536 bins occur in lines, over all documents."""
    def count(batches):
        total = np.zeros(BINS, np.int64)
        for texts, in _blocks(batches):
            total += np.bincount(_bin(line_shingles(texts)[1]), minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bin": used, "n": total[used]})

    out = np.zeros(BINS, np.int64)
    for r in docs.select(text).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toLocalIterator():
        out[r["bin"]] = r["n"]
    return out


def _filed(docs: DataFrame, key: str, text: str, common: np.ndarray) -> DataFrame:
    """(hash, doc_id, line, n, at, print): each line under its first shingles.

    ``print`` stands for the whole set and comes with the first shingle alone.  A
    copy of an earlier line in the same block of texts has one row with ``at`` -1.
    """
    rank = np.argsort(np.argsort(common, kind="stable")).astype(np.uint64) << np.uint64(48)
    names = ["hash", "doc_id", "line", "n", "at", "print"]

    def run(batches):
        for ids, texts in _blocks(batches):
            places, hashes, begins = line_shingles(texts)
            if len(places):
                yield file(np.array(ids, np.int64), begins, places, hashes)

    def file(ids, begins, places, hashes):
        # The rank of its bin and then 48 bits of its hash put a shingle in order.
        places, hashes = _sets(places, hashes, rank[_bin(hashes)] | hashes >> np.uint64(16))
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        sizes = np.diff(firsts, append=len(places))
        owners = np.searchsorted(begins, places[firsts], "right") - 1
        docs, lines = ids[owners], places[firsts] - begins[owners]
        prints = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), firsts).view(np.int64)
        by_print = np.lexsort((lines, docs, prints))
        one, two = by_print[:-1], by_print[1:]
        copy = np.zeros(len(firsts), bool)
        copy[two[(prints[one] == prints[two]) & ((docs[one] != docs[two]) | (lines[one] != lines[two]))]] = True
        # Copies are spread by their print; their other columns say nothing.
        hashes[firsts[copy]] = mix(prints[copy].view(np.uint64) + firsts[copy].astype(np.uint64))
        held = np.where(copy, 1, sizes // 5 + 1)
        owner = np.repeat(np.arange(len(firsts)), held)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
        out = (hashes[firsts[owner] + at].view(np.int64), docs[owner], lines[owner], sizes[owner],
               np.where(copy[owner], -1, at), np.where(at == 0, prints[owner], 0))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=names)

    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(
        run, "hash long, doc_id long, line long, n long, at long, print long")


def _allowed(one: Column, two: Column) -> Column:
    """Whether two lines that meet in a shingle can be similar, by what both may share before and after it."""
    most = F.least(one["before"], two["before"]) + 1 + F.least(one["after"], two["after"])
    return 180 * most >= 80 * (one["n"] + two["n"])


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines (doc_id, line) of the pairs whose whole sets are similar."""
    first = sets.select(F.col("doc_id").alias("doc_b"), F.col("line").alias("line_b"), F.col("hashes").alias("set_b"))
    common = F.size(F.array_intersect("hashes", "set_b"))
    return (pairs.join(sets, ["doc_id", "line"]).join(first, ["doc_b", "line_b"])
            .where(100 * common >= 80 * (F.size("hashes") + F.size("set_b") - common)).select("doc_id", "line").distinct())


def _line_sets(docs: DataFrame, lines: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, line, hashes): the shingles of the given lines, which all have words."""
    def run(batches):
        for ids, chosen, texts in _blocks(batches):
            own, parts = [], []
            for doc, numbers, body in zip(ids, chosen, texts, strict=True):
                split = body.split("\n")
                own += [(doc, k) for k in numbers]
                parts += [split[k] for k in numbers]
            places, hashes, _ = line_shingles(parts)
            places, hashes = _sets(places, hashes, hashes)
            ends = np.searchsorted(places, np.arange(len(own) + 1))
            names, numbers = zip(*own, strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(names, pa.int64()), "line": pa.array(numbers, pa.int64()), "hashes": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))})

    wanted = lines.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("line").alias("lines"))
    bodies = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body")).join(wanted, F.col("id") == F.col("wanted_id"))
    return bodies.select("id", "lines", "body").mapInArrow(run, "doc_id long, line long, hashes array<long>")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines with a similar earlier one: (doc_id, line), lines counted from 0.

    Earlier means a smaller id, or the same document and a smaller line.  Lines
    end at line feeds; words lie between ASCII white space, with A-Z lower-cased.  A
    line of fewer than five words is one shingle.  Blank lines repeat nothing.
    Null texts and ids have no lines, and rows that repeat an id need equal texts.
    """
    alike = Window.partitionBy("hash")
    filed = _filed(docs, key, text, shingle_counts(docs, text))
    kept = stage(filed.withColumn("holders", F.count("*").over(alike)).where("at < 0 or holders > 1").drop("holders"), "filed_lines")

    # Equal lines share their first shingle and its print.
    heads = kept.where("at = 0").select("print", "doc_id", "line")
    earliest = heads.groupBy("print").agg(F.min(F.struct("doc_id", "line")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = heads.join(earliest, "print").where(F.struct("doc_id", "line") != F.col("earliest")).select("doc_id", "line")
    copies = stage(again.union(kept.where("at < 0").select("doc_id", "line")), "equal_lines")

    # What two lines share before the place where they meet, both are filed under; what no other line is filed under doesn't count.
    shared = (kept.where("at >= 0").join(copies, ["doc_id", "line"], "left_anti")
              .withColumn("holders", F.count("*").over(alike)).where("holders > 1")
              .withColumn("before", F.row_number().over(Window.partitionBy("doc_id", "line").orderBy("at")) - 1)
              .select("hash", "doc_id", "line", "n", "before", (F.col("n") - F.col("at") - 1).alias("after")))
    shared = stage(shared, "shared_shingles")

    # Most repeats resemble the earliest line they meet.
    later = (F.col("first.doc_id") < F.col("doc_id")) | ((F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.line") < F.col("line")))
    first = shared.groupBy("hash").agg(F.min(F.struct("doc_id", "line", "n", "before", "after")).alias("first"))
    met = shared.join(first, "hash").where(later & _allowed(F.struct("n", "before", "after"), F.col("first")))
    votes = met.groupBy("doc_id", "line", F.col("first.doc_id").alias("doc_b"), F.col("first.line").alias("line_b")).count()
    pairs = votes.groupBy("doc_id", "line").agg(F.max_by(F.struct("doc_b", "line_b"), F.struct("count", "doc_b", "line_b")).alias("b"))
    pairs = pairs.select("doc_id", "line", "b.*")

    sets = stage(_line_sets(docs, shared, key, text), "line_sets")
    found = stage(_verify(pairs, sets), "repeated_lines")

    # The others are compared with every earlier line they may resemble.
    rest = shared.join(found, ["doc_id", "line"], "left_anti")
    other = shared.select("hash", F.struct("doc_id", "line", "n", "before", "after").alias("first"))
    more = rest.join(other, "hash").where(later & _allowed(F.struct("n", "before", "after"), F.col("first")))
    more = _verify(more.select("doc_id", "line", F.col("first.doc_id").alias("doc_b"), F.col("first.line").alias("line_b")).distinct(), sets)
    return copies.union(found).union(more).distinct()


def drop_lines(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` without the repeated lines; all columns stay.

    A document that loses every line with words goes, and so does one that keeps less
    than the share ``least`` of its words: it was a near copy, and what is left are scraps.
    """
    gone = repeated.groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line").alias("gone_lines"))
    joined = docs.join(gone, docs[key] == F.col("gone_id"), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("gone_lines", i.cast("long"))), "\n")
    words = lambda c: F.regexp_count(c, F.lit(r"[^\x20\x09-\x0D]+"))
    enough = (words(F.col("_left")) > 0) & (words(F.col("_left")) >= least * words(F.col(text)))
    joined = joined.withColumn("_left", F.when(F.col("gone_id").isNotNull(), left)).where(F.col("gone_id").isNull() | enough)
    return joined.withColumn(text, F.when(F.col("gone_id").isNull(), F.col(text)).otherwise(F.col("_left"))).select(*docs.columns)
