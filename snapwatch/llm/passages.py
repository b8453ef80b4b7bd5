"""Removing text that repeats earlier text byte for byte, by a hash-compared suffix sort.

Every byte goes that lies in a 100-byte string which also starts earlier.  Sorting
all suffixes of a corpus is out of reach, so only places that can repeat are sorted:

1. In every 100-byte string the run of ``ANCHOR`` bytes with the smallest hash is an
   anchor.  Equal strings have equal anchors, so strings whose anchors occur once are
   unique.  The piece around an anchor holds all 100-byte strings with it.
2. Pieces are compared by anchor and hash, 128 bits together.  A piece equal to an
   earlier one repeats whole.  Tasks settle equal pieces among their own documents
   first, so that a passage in very many documents sends few rows.
3. Different pieces with one anchor agree for some bytes to its right and to its left.
   Both directions are sorted by mergesort.  Prefix polynomial hashes and a binary
   search give how far two suffixes agree, so a comparison takes seven steps;
   neighbours are then compared byte by byte.  A 100-byte string that reaches ``k``
   bytes left of the anchor repeats if an earlier piece agrees on ``k`` bytes to the
   left and on the rest to the right.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows
from snapwatch.llm.hashing import BASE, INVERSE, as_bytes, mix, powers
from snapwatch.sources.state import stage

LENGTH, ANCHOR = 100, 32

#: How far a 100-byte string with an anchor can reach to the left of it.
REACH = LENGTH - ANCHOR

#: Text hashed at once, anchors settled together inside a task, and pieces sorted together.
BLOCK, ROWS, BATCH = 1 << 18, 1 << 20, 20_000


def prefix_sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return total


def _sliding(values: np.ndarray, width: int, smaller) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = smaller(values[:-step], values[step:])
        have += step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are smallest in some 100-byte string, and hashes of the pieces around them."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    wide = REACH + 1
    for low in range(0, max(0, len(data) - LENGTH + 1), BLOCK):
        lead = min(low, REACH)
        own = data[low - lead:low + BLOCK + 2 * LENGTH]
        total, back = prefix_sums(own), powers(INVERSE, len(own) + 1)
        last = min(len(own), lead + BLOCK + LENGTH - 1)
        hashes = mix((total[lead + ANCHOR:last + 1] - total[lead:last + 1 - ANCHOR]) * back[lead:last + 1 - ANCHOR])
        least = _sliding(hashes, wide, np.minimum)
        padded = np.concatenate([np.zeros(wide - 1, np.uint64), least, np.zeros(wide - 1, np.uint64)])
        at = np.flatnonzero(_sliding(padded, wide, np.maximum) == hashes)
        start, end = np.maximum(at + lead - REACH, 0), np.minimum(at + lead + LENGTH, len(own))
        piece = mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
        found.append((at + low, hashes[at], piece))
    at, hashes, pieces = (np.concatenate(c) for c in zip(*found, strict=True))
    at, first = np.unique(at, return_index=True)
    hashes, pieces = hashes[first], pieces[first]
    # In a short text several anchors have the whole text around them.  Of equal ones the first
    # lies in every 100-byte string, so the others add nothing and must not pass for repeats.
    whole = np.flatnonzero((at <= REACH) & (at + LENGTH >= len(data)))
    again = np.setdiff1d(np.arange(len(whole)), np.unique(hashes[whole], return_index=True)[1])
    return tuple(np.delete(x, whole[again]) for x in (at, hashes, pieces))


class Suffixes:
    """Suffixes of joined texts, each up to its own length, compared by hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, sizes
        self.total, self.back = prefix_sums(data), powers(INVERSE, len(data) + 1)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes agree, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.sizes[a], self.sizes[b])
        a, b = self.starts[a], self.starts[b]
        total, back = self.total, self.back
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = (total[a + mid] - total[a]) * back[a] == (total[b + mid] - total[b]) * back[b]
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``: a shorter one before its extensions, equal ones as ``ties`` says."""
        same, last = self.agreement(a, b), len(self.data) - 1
        differ = self.data[np.minimum(self.starts[a] + same, last)] < self.data[np.minimum(self.starts[b] + same, last)]
        ended = same == np.minimum(self.sizes[a], self.sizes[b])
        return np.where(ended, (self.sizes[a] < self.sizes[b]) | ((self.sizes[a] == self.sizes[b]) & ties), differ)

    def sort(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Mergesort inside groups ``first`` to ``last``; every element finds its place in the neighbouring run by binary search."""
        order, width = np.arange(len(first)), 1
        while len(busy := np.flatnonzero(last - first > width)):
            start, stop = first[busy], last[busy]
            run, place = np.divmod(busy - start, width)
            other = np.minimum(start + (run ^ 1) * width, stop)
            low, high, right = other.copy(), np.minimum(other + width, stop), run % 2 == 1
            while len(todo := np.flatnonzero(low < high)):
                mid = (low[todo] + high[todo]) // 2
                ahead = self.before(order[mid], order[busy[todo]], right[todo])
                low[todo] = np.where(ahead, mid + 1, low[todo])
                high[todo] = np.where(ahead, high[todo], mid)
            merged = order.copy()
            merged[start + run // 2 * 2 * width + place + low - other] = order[busy]
            order, width = merged, width * 2
        return order

    def common(self, order: np.ndarray) -> np.ndarray:
        """How many first bytes each suffix shares with the one before it in ``order``, compared byte by byte."""
        a, b = order[:-1], order[1:]
        size, out = np.minimum(self.sizes[a], self.sizes[b]), np.zeros(len(order), np.int64)
        agree = np.ones(len(a), bool)
        for k in range(int(size.max(initial=0))):
            agree &= size > k
            here = np.flatnonzero(agree)
            agree[here] = self.data[self.starts[a[here]] + k] == self.data[self.starts[b[here]] + k]
            out[1:] += agree
        return out


def repeats(groups: np.ndarray, docs: np.ndarray, at: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, end) of what repeats in pieces around anchors at ``at``, group by group.

    Rows come in order of group, document and place.  All repeated strings of a piece
    overlap, so each piece has one span at most.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    offsets = np.cumsum(sizes) - sizes
    left = np.minimum(at, REACH)
    edges = np.flatnonzero(np.diff(groups, append=groups[-1] - 1)) + 1
    last = edges[np.searchsorted(edges, np.arange(len(groups)), "right")]
    first = np.concatenate([[0], edges])[np.searchsorted(edges, np.arange(len(groups)), "right")]
    ways = []
    for way in (Suffixes(data[::-1].copy(), len(data) - offsets - left, left), Suffixes(data, offsets + left, sizes - left)):
        order = way.sort(first, last)
        common = way.common(order)
        common[first] = -1
        ways.append((order, common))
    low, high = np.full(len(groups), LENGTH), np.full(len(groups), -1)
    for reach in range(REACH + 1):
        key = np.zeros(len(groups), np.int64)
        for (order, common), depth in zip(ways, (reach, LENGTH - reach), strict=True):
            key[order] = key[order] * len(groups) + np.cumsum(common < depth) - 1
        whole = np.flatnonzero((left >= reach) & (sizes - left >= LENGTH - reach))
        later = np.ones(len(whole), bool)
        later[np.unique(key[whole], return_index=True)[1]] = False
        low[whole[later]] = np.minimum(low[whole[later]], reach)
        high[whole[later]] = reach
    found = high >= 0
    return docs[found], (at - high)[found], (at - low)[found] + LENGTH


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _settled(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Anchors of one block of documents: the first of equal pieces stay open (end 0), the later ones become spans."""
    doc, at, anchor, piece = (np.concatenate(c) for c in zip(*rows, strict=True))
    order = np.lexsort((at, doc, piece, anchor))
    same = np.zeros(len(order), bool)
    same[1:] = (anchor[order[1:]] == anchor[order[:-1]]) & (piece[order[1:]] == piece[order[:-1]])
    twin = np.zeros(len(order), bool)
    twin[1:] = same[1:] & (doc[order[1:]] == doc[order[:-1]]) & (at[order[1:]] == at[order[:-1]])
    order, same = order[~twin], same[~twin]
    later = np.sort(order[same])
    # Anchors of a document follow each other, so touching spans become one.
    begin = np.maximum(at[later] - REACH, 0)
    new = np.ones(len(later), bool)
    new[1:] = (doc[later[1:]] != doc[later[:-1]]) | (begin[1:] > at[later[:-1]] + LENGTH)
    heads, tails = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
    spans, ends, still = later[heads], at[later[tails]] + LENGTH, order[~same]
    columns = [np.concatenate([anchor[still], mix(anchor[spans] + np.uint64(1))]).view(np.int64),
               np.concatenate([piece[still], piece[spans]]).view(np.int64), np.concatenate([doc[still], doc[spans]]),
               np.concatenate([at[still], begin[heads]]), np.concatenate([np.zeros(len(still), np.int64), ends])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "piece", "doc_id", "at", "end"])


def _anchored(batches):
    rows, size = [], 0
    for batch in batches:
        for doc, body in zip(*batch.columns, strict=True):
            at, hashes, pieces = anchors(as_bytes(body.as_py()))
            rows.append((np.full(len(at), doc.as_py(), np.int64), at, hashes, pieces))
            size += len(at)
            if size >= ROWS:
                yield _settled(rows)
                rows, size = [], 0
    if rows:
        yield _settled(rows)


def _sorted_spans(batches):
    """Rows (anchor, doc_id, at, piece) come anchor by anchor; whole groups are sorted together."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def flush(rows: pa.Table):
        places = np.stack([rows.column(k).to_numpy() for k in range(3)])
        new = np.append(True, (places[:, 1:] != places[:, :-1]).any(0))
        found = repeats(*places[:, new], rows.column(3).filter(pa.array(new)).to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["doc_id", "start", "end"])

    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= BATCH:
            rows = pa.Table.from_batches(waiting)
            anchor = rows.column(0).to_numpy()
            done = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if anchor[0] != anchor[-1] else 0
            if done:
                yield flush(rows.slice(0, done))
            waiting = rows.slice(done).to_batches()
            size = len(anchor) - done
    if size:
        yield flush(pa.Table.from_batches(waiting))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept), with the remaining bytes in ``kept``.

    Earlier means a smaller id, or the same document and an earlier start.  All is
    judged on the texts as given, not on what is left of them.  Null texts are empty,
    and nothing goes from texts of under 100 bytes.  Rows that repeat an id need equal
    texts and count once; each gets its row.  Texts without an id stay whole and make no
    other text a repeat.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
             .mapInArrow(_anchored, "anchor long, piece long, doc_id long, at long, end long"))
    same = Window.partitionBy("anchor")
    before = F.lag(F.struct("piece", "doc_id", "at")).over(same.orderBy("piece", "doc_id", "at"))
    earlier = (before["piece"] == F.col("piece")) & ((before["doc_id"] != F.col("doc_id")) | (before["at"] != F.col("at")))
    met = stage(found.select("*", F.coalesce(earlier, F.lit(False)).alias("again"),
                             (F.min("piece").over(same) != F.max("piece").over(same)).alias("differ"))
                .where("end > 0 or again or differ")
                .select("doc_id", "at", "end", F.when(~F.col("again") & (F.col("end") == 0), F.col("anchor")).alias("anchor")), "anchors")
    equal = met.where("anchor is null").select(
        "doc_id", F.when(F.col("end") > 0, F.col("at")).otherwise(F.greatest(F.col("at") - REACH, F.lit(0))).alias("start"),
        F.when(F.col("end") > 0, F.col("end")).otherwise(F.col("at") + LENGTH).alias("end"))
    marks = met.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("at", "anchor")).alias("marks"))

    def make():
        def cut(doc, body, own):
            data = as_bytes(body).tobytes()
            for mark in own:
                yield mark["anchor"], doc, mark["at"], data[max(0, mark["at"] - REACH):mark["at"] + LENGTH]

        return cut

    pieces = map_rows(docs.join(marks, "doc_id").select("doc_id", "text", "marks"), make, "anchor long, doc_id long, at long, piece binary")
    differing = (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "at")
                 .mapInArrow(_sorted_spans, "doc_id long, start long, end long"))
    spans = equal.union(differing).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def keep():
        def rest_of(doc, body, spans):
            data = as_bytes(body).tobytes()
            gone = _joined([(s["start"], min(s["end"], len(data))) for s in spans or []])
            edges = [0, *[x for span in gone for x in span], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield doc, len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept

        return rest_of

    return map_rows(docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans"), keep,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
