"""Ranked search against scoring every document for every item, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from snapwatch.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, top):
    """Every item's best documents, scored one by one."""
    have = [(i, len(w), Counter(w)) for i, text in docs if (w := words(text))]
    n, total = len(have), sum(size for _, size, _ in have)
    held = Counter(t for _, _, c in have for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, size, counts in have:
            part = 75 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * part))
                        for t in words(text) if t in counts)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_best_documents_equal_scoring_all_of_them(spark):
    rng = random.Random(2)
    vocabulary = ["été", "ÉTÉ", "x1", "II", "ii"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice((" ", "-", "\n", "_")) for _ in range(n))
    docs = [(i, text(rng.choice((1, 3, 30, 300)))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "... !"), (153, "w1 " * 1000), (154, docs[3][1]), (155, docs[3][1]), (155, docs[3][1]), (None, "w1 w2")]
    items = [(i, text(8)) for i in range(12)] + [(12, None), (13, "?"), (14, "nowhere"), (15, "w1 w1 W1 nowhere"), (16, docs[3][1])]
    have = spark.createDataFrame([(i, x, 7) for i, x in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    want = ranked(docs, items, 5)
    for block in (1 << 20, 100):
        got = ranking.rank_documents(have, asked, top=5, block=block).collect()
        assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == want
    assert ranking.rank_documents(have.where("false"), asked).count() == 0
    assert ranking.rank_documents(have, asked.where("false")).count() == 0


def test_bounds_are_never_below_scores():
    rng = random.Random(3)
    queries = ranking.Queries([0, 1], [[b"a", b"b", b"b"], [b"c"]])
    queries.weigh({0: 3, 1: 1}, 10)
    for _ in range(200):
        counts = Counter(rng.choices([b"a", b"b", b"c", *(str(i).encode() for i in range(30))], k=rng.randint(1, 900)))
        bounds = queries.bounds(ranking.sketch(counts), 90)
        assert all(bounds[q] >= queries.score(q, counts, 90) for q in (0, 1))
