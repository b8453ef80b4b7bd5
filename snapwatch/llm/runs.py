"""Finding stretches of text that repeat themselves, by a dictionary of basic factors.

A run is a stretch of words with a period ``q``: words ``q`` apart are equal, for at
least two periods, and no neighbouring word carries on.  Generated and broken texts
are full of them ("yes yes yes", a menu printed forty times).

For every power of two ``L`` the stretches of ``L`` words, the basic factors, are
named so that equal ones share a name; a name of ``2 L`` words comes from two names of
``L``.  A run whose period lies between ``L`` and ``2 L`` holds a factor whose next
occurrence, ``L`` or more words on, is exactly a period away.  Such successors propose
periods.  Occurrences that follow each other form a progression and make one
proposal.  The names, longest first, then tell how far it extends either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Words of several texts that are searched together, unless one text is longer.
WORDS = 1 << 18


class Factors:
    """Names of the factors of a row of numbers, for every power of two up to the longest that repeats.

    ``names[k][i]`` stands for the ``2**k`` numbers from ``i``.  A factor that occurs once
    gets a name of its own, ``n + i``, and is in no longer factor that repeats.
    """

    def __init__(self, numbers: np.ndarray):
        self.n = len(numbers)
        self.names: list[np.ndarray] = []
        self.repeats: list[tuple[np.ndarray, np.ndarray]] = []
        keys, at = numbers.astype(np.int64), np.arange(self.n)
        while len(at):
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            new = np.append(True, keys[1:] != keys[:-1])
            group = np.cumsum(new) - 1
            often = np.bincount(group)[group] > 1
            if not often.any():
                break
            width = 1 << len(self.names)
            names = np.arange(self.n, 2 * self.n - width + 1, dtype=np.int32)
            names[at[often]] = group[often]
            self.names.append(names)
            self.repeats.append((group[often], at[often]))
            first, second = names[:-width], names[width:]
            at = np.flatnonzero((first < self.n) & (second < self.n))
            keys = first[at].astype(np.int64) * self.n + second[at]

    def proposals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, period): the numbers of ``start .. end`` equal those a period later."""
        found = [np.zeros((3, 0), np.int64)]
        for k, (group, at) in enumerate(self.repeats):
            width = 1 << k
            place = group * (2 * self.n) + at
            later = np.minimum(np.searchsorted(place, place + width), len(place) - 1)
            apart = place[later] - place
            near = (apart >= width) & (apart < 2 * width)
            start, period = at[near], apart[near]
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            new = np.ones(len(start) + 1, bool)
            new[1:-1] = (start[1:] != start[:-1] + 1) | (period[1:] != period[:-1])
            edges = np.flatnonzero(new)
            found.append(np.stack([start[edges[:-1]], start[edges[1:] - 1] + width, period[edges[:-1]]]))
        return tuple(np.concatenate(found, 1))

    def extend(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The furthest start and end between which all numbers equal those a period later."""
        start, end = start.copy(), end.copy()
        for k in reversed(range(len(self.names))):
            width, names = 1 << k, self.names[k]
            last = len(names) - 1
            more = (end + period <= last) & (names[np.minimum(end, last)] == names[np.minimum(end + period, last)])
            end[more] += width
            low = start - width
            more = (low >= 0) & (names[np.clip(low, 0, last)] == names[np.clip(low + period, 0, last)])
            start[more] -= width
        return start, end


def runs_in(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``shortest`` numbers or more, by start, then period."""
    factors = Factors(numbers)
    start, end, period = factors.proposals()
    start, end = factors.extend(start, end, period)
    length = end - start + period
    keep = length >= np.maximum(shortest, 2 * period)
    start, length, period = start[keep], length[keep], period[keep]
    # Multiples of a period give the same stretch: the smallest stays.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    found = np.stack([start[new], length[new], period[new]], 1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _searched(rows: list[tuple], shortest: int, id_type: pa.DataType) -> pa.RecordBatch:
    """Result rows of some texts, given as (id, words), searched together."""
    numbers, sizes = [], np.array([len(words) for _, words in rows], np.int64)
    known = 0
    for _, words in rows:
        # Every text numbers its own words, so nothing repeats across texts.
        seen: dict[bytes, int] = {}
        numbers += [seen.setdefault(w, known + len(seen)) for w in words]
        known += len(seen)
    found = runs_in(np.array(numbers, np.int64), shortest)
    ends = np.cumsum(sizes)
    edges = np.searchsorted(found[:, 0], np.append(0, ends))
    out: list[list] = [[] for _ in range(6)]
    for i, (ident, words) in enumerate(rows):
        own = found[edges[i]:edges[i + 1]] - [ends[i] - sizes[i], 0, 0]
        if len(own):
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, own[:, 0] + own[:, 2], 1)
            np.add.at(steps, own[:, 0] + own[:, 1], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
        for column, value in zip(out, (ident, int(sizes[i]), own[:, 0], own[:, 1], own[:, 2], b" ".join(words)), strict=True):
            column.append(value)
    longs = pa.list_(pa.int64())
    kinds = [id_type, pa.int64(), longs, longs, longs, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)],
                                      names=["id", "n_words", "starts", "lengths", "periods", "kept"])


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """Runs of every text, and the text with one period of each: (key, n_words, runs, kept).

    ``runs`` lists (start, length, period) in words, counted from 0, by start, then
    period; ``kept`` joins the remaining words by one space.  Words are what stands
    between ASCII white space; case counts.  A null or empty text has no words, no runs
    and an empty ``kept``.  Repeated rows are searched once each; other columns are
    ignored.  Nothing is shuffled.  A task holds one text at a time, or several short
    ones, and for a text that repeats throughout about four bytes per word and level.
    """
    kind = docs.schema[key].dataType
    id_type = to_arrow_type(kind)

    def search(batches):
        rows, size = [], 0
        for batch in batches:
            for ident, body in zip(*batch.columns, strict=True):
                words = (body.as_py() or b"").split()
                if rows and size + len(words) > WORDS:
                    yield _searched(rows, shortest, id_type)
                    rows, size = [], 0
                rows.append((ident.as_py(), words))
                size += len(words)
        if rows:
            yield _searched(rows, shortest, id_type)

    found = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("body")).mapInArrow(
        search, f"id {kind.simpleString()}, n_words long, starts array<long>, lengths array<long>, periods array<long>, kept binary")
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return found.select(F.col("id").alias(key), "n_words", runs.alias("runs"), F.col("kept").cast("string").alias("kept"))
