"""Finding passages of benchmark items in documents.

Windows as long as each item slide over a document.  A window's SimHash, 64 signs
of summed shingle hashes, is looked up among those of the items of that length:
cut into eight blocks, two fingerprints that differ in at most 23 bits differ in
at most 2 bits of some block, so the items near each block value are tabled and
none within the radius is missed.  Fingerprints within the radius are verified by
the weighted Jaccard similarity of their shingles, each weighing as often as it occurs.
No item changes what another one matches, so an edited item is found however many
variants of it the benchmark holds.  Windows that hold no shingle of any item have
similarity 0 and are passed over at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows
from snapwatch.llm.hashing import as_bytes, mix, shingles, words
from snapwatch.sources.state import stage

WIDTH, RADIUS, BLOCKS = 5, 23, 8
BITS = np.array([bin(x).count("1") for x in range(256)])

#: Characters of benchmark text that one pass over the documents carries along.
PASS = 32_000_000

#: Shingles whose signs are summed at once.
REGION = 20_000


def signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each hash."""
    bits = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1)
    return bits * 2.0 - 1


def counted(hashes: np.ndarray) -> np.ndarray:
    """Hashes where the second, third ... of equal ones differ, so that sets of them compare as weighted sets."""
    hashes = np.sort(hashes)
    place = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)], place, 0))
    return np.where(place > first, mix(hashes + (place - first).astype(np.uint64)), hashes)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """Eight bytes per row of summed signs."""
    return np.packbits(sums > 0, axis=1)


class Items:
    """Benchmark items by length, with block tables for the search of fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        same: dict[bytes, tuple[list[int], np.ndarray]] = {}
        for i, text in items:
            h = words(as_bytes(text))[0]
            if len(h):
                same.setdefault(h.tobytes(), ([], h))[0].append(i)
        found = [x for x in same.values() if len(x[1]) >= WIDTH]
        self.short: dict[int, dict[int, list[int]]] = {}
        for ids, h in same.values():
            if len(h) < WIDTH:
                self.short.setdefault(len(h), {})[int(shingles(h, WIDTH)[0])] = ids
        runs = [shingles(h, WIDTH) for _, h in found]
        self.known = np.unique(np.concatenate(runs or [np.zeros(0, np.uint64)]))
        self.ids = [i for i, _ in found]
        self.sets = [counted(r) for r in runs]
        prints = [fingerprints(signs(r).sum(0)[None])[0] for r in runs]
        self.by_length = {}
        for length in sorted({len(h) for _, h in found}):
            own = [k for k, (_, h) in enumerate(found) if len(h) == length]
            marks = np.stack([prints[k] for k in own])
            near = BITS[np.arange(256)[:, None, None] ^ marks[None]] <= RADIUS // BLOCKS
            self.by_length[length] = np.array(own), marks, near.transpose(2, 0, 1).copy()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.known[at] == hashes

    def similarity(self, item: int, window: np.ndarray) -> float:
        common = len(np.intersect1d(self.sets[item], counted(window), assume_unique=True))
        return common / (len(self.sets[item]) + len(window) - common)

    def search_short(self, hashes: np.ndarray, inside: int):
        """Like :meth:`search` for items of fewer words than a shingle, which match word for word."""
        for length, items in self.short.items():
            if len(hashes) < length or length < inside and len(hashes) > length:
                continue
            runs = shingles(hashes, length)
            last: dict[int, int] = {}
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                run = int(runs[at])
                if run not in last or at > last[run] + length:
                    for ident in items[run]:
                        yield ident, at, at + length, 1.0
                last[run] = at

    def search(self, text: str | None, least: float, inside: int = 1):
        """(item id, first word, word after the last, similarity) of the best window in each stretch of matches."""
        hashes = words(as_bytes(text))[0]
        yield from self.search_short(hashes, inside)
        if not len(hashes) or not len(self.known):
            return
        runs = shingles(hashes, WIDTH)
        hits = np.flatnonzero(self.holds(runs))
        longest = max(self.by_length)
        found: dict[int, dict[int, tuple[float, int]]] = {}
        while len(hits):
            part = hits[hits < hits[0] + REGION]
            hits = hits[len(part):]
            low, high = max(0, part[0] - longest), min(len(runs), part[-1] + longest)
            own = runs[low:high]
            total = np.concatenate([np.zeros((1, 64)), np.cumsum(signs(own), 0)])
            held = np.concatenate([[0], np.cumsum(self.holds(own))])
            for length, (items, marks, tables) in self.by_length.items():
                wide = min(max(1, length - WIDTH + 1), len(own))
                starts = np.flatnonzero(held[wide:] > held[:-wide])
                prints = fingerprints(total[starts + wide] - total[starts])
                near = tables[0][prints[:, 0]]
                for block in range(1, BLOCKS):
                    near |= tables[block][prints[:, block]]
                at, which = near.nonzero()
                close = BITS[marks[which] ^ prints[at]].sum(1) <= RADIUS
                for start, item in zip(starts[at[close]].tolist(), items[which[close]].tolist(), strict=True):
                    score = self.similarity(item, own[start:start + wide])
                    if score >= least:
                        found.setdefault(item, {})[low + start] = score, min(length, len(hashes))
        for item, places in found.items():
            best, last = None, None
            for at in [*sorted(places), None]:
                if best is not None and (at is None or at > last + places[last][1]):
                    for ident in self.ids[item]:
                        yield ident, best, best + places[best][1], places[best][0]
                    best = None
                if at is not None:
                    best = at if best is None or places[at][0] > places[best][0] else best
                    last = at


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               least: float = 0.8, inside: int = 1) -> DataFrame:
    """Passages like a benchmark item: (doc_id, item_id, start_word, end_word, similarity).

    Only documents with such a passage have rows.  Words lie between ASCII white
    space, with A-Z lower-cased; positions count them from 0, ends are exclusive.
    A document shorter than an item is one window.  Items under five words match word
    for word; those of fewer than ``inside`` words, five at most, only as a whole document.  Null and empty texts and items
    match nothing; repeated items are found once each.  A benchmark of more than 32
    million characters is carried past the documents in several passes, one after the
    other.
    """
    items = benchmark.where(F.length(text) > 0).select(F.col(item).cast("long").alias("item"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // PASS) or 1

    def one(number: int) -> DataFrame:
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()]

        def make():
            index = Items(own)
            return lambda doc, body: ((doc, *leak) for leak in index.search(body, least, inside))

        return map_rows(docs.select(key, text), make, "doc_id long, item_id long, start_word long, end_word long, similarity double")

    if passes == 1:
        return one(0)
    return reduce(DataFrame.unionByName, [stage(one(number), "leaks") for number in range(passes)])
