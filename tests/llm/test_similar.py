"""Near-equal documents against comparing every pair, on texts made up for the test."""

import re

import numpy as np

from snapwatch.llm import links, similar_documents as sim


def plain_components(texts):
    sets = {}
    for i, text in texts.items():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def near_copies(rng):
    """Groups of edited copies, chains of edits, shared passages, repeats and odd rows."""
    vocabulary = [f"w{i}" for i in range(3000)]
    fresh = lambda n: rng.choice(vocabulary, n).tolist()
    passage, out = fresh(60), []
    for size in (5, 8, 30, 120, 400):
        base = fresh(size)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(len(copy))] = "edit" + str(rng.integers(999))
            out.append(" ".join(copy))
        chain = list(base)
        for k in range(8):
            chain[(k * 11) % size] = f"step{k}"
            out.append(" ".join(chain))
    out += [" ".join(fresh(20) + passage + fresh(20)) for _ in range(15)]
    out += [None, "", " \t\n", "one", "ONE", "One two", "a b c d", "a  b\tc d", "a b c d e", "Ünï cödé x y z", "ünï cödé x y z", "x " * 5000]
    rng.shuffle(out)
    return {3 * i + 1: x for i, x in enumerate(out)}


def test_documents_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sim, "BLOCK", 5)
    for seed in (1, 2):
        texts = near_copies(np.random.default_rng(seed))
        docs = spark.createDataFrame([(i, x, 1) for i, x in texts.items()], "doc_id long, text string, n long")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in sim.link_documents(docs).collect()}
        assert got == plain_components(texts)
    assert sim.link_documents(docs.where("false")).count() == 0


def test_count_tree_misses_no_similar_pair():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 9, (40, 64))
    points = np.concatenate([np.maximum(base + rng.integers(-1, 2, base.shape) * (rng.random(base.shape) < 0.3), 0) for _ in range(6)])
    sizes = points.sum(1)
    asked, found = sim.CountTree(points, sizes).search(points, sizes)
    got = set(zip(asked.tolist(), found.tolist()))
    common = np.minimum(points[:, None], points[None]).sum(2)
    assert got == set(zip(*(x.tolist() for x in np.nonzero(sim.similar(common, sizes[:, None], sizes[None])))))


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(pairs[::-1], "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200, 202: 200}
