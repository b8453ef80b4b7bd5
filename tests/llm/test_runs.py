"""Runs against a search of every period, on texts made up for the test."""

import itertools
import random

import numpy as np

from snapwatch.llm import runs


def every_run(words, shortest):
    """Rows (start, length, smallest period), found by comparing all words a period apart."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_all_short_rows_of_two_words():
    for n in range(12):
        for row in itertools.product((0, 1), repeat=n):
            assert [tuple(r) for r in runs.runs_in(np.array(row, np.int64), 2)] == every_run(row, 2)


def test_runs_and_what_is_kept(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \t\r\n ", 3: "no " * 11, 4: "no " * 12, 5: "No no " * 30, 6: "a b a a b " * 40, 7: "x y " * 20}
    for i in range(8, 120):
        words = []
        while len(words) < rng.randint(1, 200):
            words += [rng.choice("abc") for _ in range(rng.randint(1, 15))] * rng.randint(1, 5)
        texts[i] = rng.choice((" ", "\n", "  ")).join(words)
    rows = [(i, x, 1) for i, x in texts.items()] + [(5, texts[5], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = runs.find_runs(docs).collect()
    assert len(got) == len(rows) and sum(r.doc_id == 5 for r in got) == 2
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        want = every_run(words, 12)
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        assert r.kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert runs.find_runs(docs.where("false")).count() == 0
