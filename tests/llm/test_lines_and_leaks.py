"""Line removal and benchmark search against brute force, and the whole pipeline, on texts made up for the tests."""

from collections import Counter

import numpy as np

import corpus_pipeline
from snapwatch.llm import leaks, similar_lines as sl


def shingle_set(words):
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def random_words(rng, n):
    return [f"w{i}" for i in rng.integers(0, 4000, n)]


def test_lines_against_all_pairs(spark):
    for seed in (1, 2):
        rng = np.random.default_rng(seed)
        bases = [random_words(rng, n) for n in (1, 3, 5, 6, 9, 14, 30, 60, 200)]
        texts = {}
        for doc in range(60):
            lines = []
            for _ in range(6):
                line = list(bases[rng.integers(len(bases))]) if rng.random() < 0.7 else random_words(rng, 12)
                for _ in range(rng.integers(0, 4)):
                    line[rng.integers(len(line))] = f"edit{rng.integers(99)}"
                lines.append(" ".join(line))
            texts[doc * 2] = "\n".join([*lines, "", "  "])
        texts |= {901: None, 902: "", 903: "\n\n", 904: "W1 w2\tw3", 905: "w1  W2 w3 \n w1 w2 w3", 906: "é " * 3000}
        docs = spark.createDataFrame([(i, x, 0) for i, x in texts.items()], "doc_id long, text string, line int").repartition(5)
        got = {tuple(r) for r in sl.repeated_lines(docs).collect()}
        earlier, want = [], set()
        for doc in sorted(texts):
            for k, line in enumerate((texts[doc] or "").split("\n")):
                own = shingle_set(line.lower().split())
                if own:
                    if any(100 * len(own & s) >= 80 * len(own | s) for s in earlier):
                        want.add((doc, k))
                    earlier.append(own)
        assert got == want
        left = {r.doc_id: r.text for r in sl.drop_lines(docs, sl.repeated_lines(docs)).collect()}
        for doc, text in texts.items():
            rest = [x for k, x in enumerate((text or "").split("\n")) if (doc, k) not in want]
            if any((doc, k) in want for k in range(400)) and not "".join(rest).strip():
                assert doc not in left
            else:
                assert left[doc] == (text and "\n".join(rest))
    assert sl.repeated_lines(docs.where("false")).count() == 0


def test_leaks_against_every_window(spark):
    rng = np.random.default_rng(8)
    items = {i: random_words(rng, int(n)) for i, n in enumerate(rng.integers(14, 60, 25))}
    items[25], items[26] = items[3], random_words(rng, 5)
    texts = {}
    for doc in range(80):
        passage = list(items[int(rng.integers(27))])
        for _ in range(rng.integers(0, 3)):
            passage[rng.integers(len(passage))] = "edit"
        texts[doc] = " ".join(random_words(rng, int(rng.integers(0, 40))) + (passage if doc % 4 else []) + random_words(rng, int(rng.integers(0, 40))))
    texts |= {100: None, 101: "", 102: "w1", 103: " ".join(random_words(rng, 60_000) + items[7]), 104: " ".join(items[1]).upper()}
    docs = spark.createDataFrame([(i, x, 1) for i, x in texts.items()], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(x), 1) for i, x in items.items()] + [(40, None, 1), (41, "", 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, bench).collect()}
    runs = lambda x: Counter(tuple(x[k:k + 5]) for k in range(max(1, len(x) - 4)))
    sets = {i: runs(x) for i, x in items.items()}
    want = set()
    for doc, text in texts.items():
        words = (text or "").lower().split()
        if doc == 103:
            words = words[-200:]
        for i, s in sets.items():
            for at in range(max(1, len(words) - len(items[i]) + 1)):
                own = runs(words[at:at + len(items[i])])
                if (own & s).total() / (own | s).total() >= 0.8:
                    want.add((doc, i))
    assert set(got) == want and {(104, 1), (103, 7)} <= want
    assert got[103, 7].start_word == 60_000 and got[103, 7].similarity == 1
    assert leaks.find_leaks(docs, bench.where("false")).count() == 0 and leaks.find_leaks(docs.where("false"), bench).count() == 0


def test_repeating_a_benchmark_item_loses_no_match(spark):
    item = [f"w{i}" for i in range(50)]
    edited = " ".join([*item[:25], "edit", *item[26:]])
    docs = spark.createDataFrame([(1, "before it " + edited + " and after")], "doc_id long, text string")
    for times in (1, 2, 10):
        bench = spark.createDataFrame([(i, (" " if i % 2 else "  ").join(item)) for i in range(times)], "item_id long, text string")
        found = leaks.find_leaks(docs, bench).collect()
        assert sorted(r.item_id for r in found) == list(range(times))
        assert {(r.start_word, r.end_word, round(r.similarity, 2)) for r in found} == {(2, 52, 0.8)}


def test_edited_items_are_found_among_their_variants(spark):
    """One word of each item is edited in a document; the benchmark holds 0, 1 or 9 variants with other words edited."""
    rng = np.random.default_rng(12)
    edit = lambda x: [*x[:(k := int(rng.integers(len(x))))], f"new{rng.integers(10**6)}", *x[k + 1:]]
    for variants in (0, 1, 9):
        items = [random_words(rng, 60) for _ in range(20)]
        docs = spark.createDataFrame([(i, " ".join(random_words(rng, 30) + edit(x) + random_words(rng, 30))) for i, x in enumerate(items)], "doc_id long, text string")
        bench = [(100 * i + k, " ".join(edit(x) if k else x)) for i, x in enumerate(items) for k in range(variants + 1)]
        found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()}
        assert sum((i, 100 * i) in found for i in range(20)) >= 18 and {i // 100 for _, i in found} <= set(range(20))
        assert all(doc == i // 100 for doc, i in found)


def test_passes_find_what_one_pass_finds(spark, monkeypatch):
    """Items that share a long phrase."""
    rng = np.random.default_rng(5)
    phrase = random_words(rng, 20)
    items = [phrase + random_words(rng, 20) for _ in range(12)]
    texts = [" ".join([*x[:k], "edit", *x[k + 1:]]) for x in items for k in (3, 10, 21, 30, 38)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = lambda: {(*r[:4], round(r.similarity, 9)) for r in leaks.find_leaks(docs, bench).collect()}
    whole = found()
    monkeypatch.setattr(leaks, "PASS", 500)
    assert whole and found() == whole


def test_short_items_are_found_inside_documents():
    index = leaks.Items([(1, "b"), (2, "c  D"), (3, "c d"), (4, "d e f g"), (5, "x y z"), (6, "a b c d e f")])
    found = lambda text, **more: sorted(index.search(text, 0.8, **more))
    assert found("a b c d e f g B") == [(1, 1, 2, 1.0), (1, 7, 8, 1.0), (2, 2, 4, 1.0), (3, 2, 4, 1.0), (4, 3, 7, 1.0), (6, 0, 6, 1.0)]
    assert found("a b c d e f g B", inside=5) == [(6, 0, 6, 1.0)]
    assert found("X y z", inside=5) == [(5, 0, 3, 1.0)] and found("x y") == found("") == []
    assert list(leaks.Items([(1, "b")]).search("a b c d e f", 0.8)) == [(1, 1, 2, 1.0)]


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark, tmp_path):
    """Made-up English-like texts; 0 and 1 are copies, 2 holds a benchmark item."""
    rng = np.random.default_rng(6)
    write = lambda n: " ".join(rng.choice("the of and to in that was for with this from have they would there their".split(), n)) + " x".join(map(str, rng.integers(0, 9999, 3)))
    texts = [write(80) for _ in range(30)]
    texts[1] = texts[0]
    item = " ".join(f"leak{i}" for i in range(30))
    texts[2] += " " + item
    spark.createDataFrame([(i, x, "en", "s", len(x)) for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, *range(3, 30)}
