"""Removal of repeated bytes against looking up every 100-byte string, on texts made up for the test."""

import hashlib

import numpy as np

from snapwatch.llm import passages


def test_repeats_against_a_dictionary_of_strings(spark):
    rng = np.random.default_rng(3)
    fresh = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    shared = [fresh(n) for n in (99, 100, 101, 150, 400)]
    texts = {9 * i + 2: fresh(int(rng.integers(0, 90))) + shared[rng.integers(5)] + fresh(int(rng.integers(0, 90))) + shared[rng.integers(5)] for i in range(40)}
    texts |= {1000: None, 1001: "", 1002: "ab" * 400, 1003: "ab" * 60, 1004: "x" * 99, 1005: "x" * 99, 1006: texts[2], 1007: texts[2], 0: texts[11]}
    docs = spark.createDataFrame([(i, x, 1) for i, x in texts.items()], "doc_id long, text string, start int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.remove_repeats(docs).collect()}
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    assert got == want
    assert passages.remove_repeats(docs.where("false")).count() == 0


def test_short_texts_that_repeat_themselves(spark):
    """Each text stands alone: a made-up sentence said over and over, of 100 to 330 bytes."""
    rng = np.random.default_rng(8)
    texts: list[str] = []
    for _ in range(400):
        said = f"{len(texts)}#" + "".join(rng.choice(list("abc. "), int(rng.integers(1, 170))))
        texts.append((said * 400)[:int(rng.integers(100, 331))])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in passages.remove_repeats(docs).collect()}
    for i, text in enumerate(texts):
        seen, gone = set(), set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(text[at:at + 100])
        assert got[i] == len(gone), text
    assert sum(n == 0 for n in got.values()) > 100


def test_one_letter_many_times(spark):
    for n in (100, 101, 110, 168, 169, 400):
        row = passages.remove_repeats(spark.createDataFrame([(1, "x" * n)], "doc_id long, text string")).first()
        assert row.n_removed == (n - 1 if n > 100 else 0)


def test_repeated_rows_count_once_and_texts_without_id_stay(spark):
    text = "".join(np.random.default_rng(4).choice(list("abcdefgh "), 500))
    other = text[:250] + "#" + text[250:]
    docs = spark.createDataFrame([(5, text), (5, text), (7, other), (7, other), (None, text)], "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in passages.remove_repeats(docs).collect())
    assert got == [(0, 500, 0), (5, 500, 0), (5, 500, 0), (7, 501, 500), (7, 501, 500)]


def test_suffixes_are_sorted_inside_their_groups():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 2, 4000).astype(np.uint8)
    starts, sizes = rng.integers(0, 3900, 300), rng.integers(0, 100, 300)
    edges = np.array([0, 1, 3, 10, 200, 300])
    first, last = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    order = passages.Suffixes(data, starts, sizes).sort(first, last)
    suffix = [data[a:a + n].tobytes() for a, n in zip(starts, sizes, strict=True)]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        assert order[low:high].tolist() == sorted(range(low, high), key=suffix.__getitem__)
