"""Operators that judge each row by itself, on small rows made up for the tests."""

import binascii
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapwatch.llm import language, licences, packing, personal, queries, urls

#: Null, empty, blank, one word, non-ASCII, a special token's string and a very long text.
TEXTS = [None, "", " \n ", "word", "Grüße, 세계 🎉 <|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext", "It's 12 o'clock.\n\n  Now", "lorem ipsum 12 " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, x, "extra") for i, x in enumerate(TEXTS)], "doc_id long, text string, length string")


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_by_powers(docs).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(r.length == 2 ** r.bucket <= 2048 and r.doc_tokens == len(ids) and r.offset == 0 for r in own)
        assert len({r.length for r in own if r.length < 2048}) == sum(r.length < 2048 for r in own)


def test_packing_an_empty_table_and_bad_length(docs):
    assert packing.pack_by_powers(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        packing.pack_by_powers(docs, longest=1000)


def test_buckets_hold_equal_lengths(spark, docs, tmp_path):
    packing.write_buckets(packing.pack_by_powers(docs), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.groupBy("bucket").agg(F.count_distinct("length").alias("n")).where("n > 1").count() == 0


URLS = [None, "", "example.com/en/", "http://example.com/en/1", "http://WWW.Example.com/en/1?x#y", "https://a.example.net/fr/",
        "https://example.net/frx", "https://shop.test/", "https://shop.test/a/login", "ftp://casino.test", "http://notexample.com/en/2",
        "http://com/x", "http://x.com", "http://example.com/EN/1", "a://b://c", "http://k.net/es/login", "http://x.test/a\nb/cart?z"]


def plain_verdict(url):
    head, mark, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if mark else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if mark else ""
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    best = None
    for verdict, rule in (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                          ("block", "net/es/"), ("block", "net/fr/")):
        own, path_start = rule.split("/", 1)
        if ("." + host).endswith("." + own) and path.startswith("/" + path_start) and (not best or len(rule) > len(best[1])):
            best = verdict, rule
    return host, path, best


def test_url_rules_against_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    for i, url in enumerate(URLS):
        host, path, best = plain_verdict(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, best and best[1])
        if best:
            assert rows[i].verdict == best[0]
    assert [i for i in rows if rows[i].verdict == "block" and not rows[i].rule] == [8, 9, 16]
    assert urls.judge_urls(pages.where("false")).count() == 0


LICENCES = [None, "", "CC BY", "a cc-by b CC_BY cc  by", "GNU General Public License, general public", "All rights reserved. all RIGHTS reserved",
            "Licensed under the Apache License, Version 2.0.", "É cc by é", "all rights all rights reserved", "ccby cc éby",
            "word " * 30_000 + "cc by", "Released under the MIT License.", "cc cc by by"]


def test_licences_against_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(LICENCES)], "doc_id long, text string, words string")
    rows = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for i, text in enumerate(LICENCES):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text[:50]
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[6].labels == "apache" and rows[6].score == 1 and rows[11].labels == "mit"
    plan = licences.scan_licences(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


# Addresses and numbers made up for the tests; the card numbers are published test numbers.
PERSONAL = [None, "", "a@b.c", "x a@b.c@d.e, @q.r@s.t a@b a@b.c.", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.255", "4111 1111 1111 1111",
            "4111-1111-1111-1111x 4111111111111112", "+1 (555) 123-4567 +12 +1 2 3 4 5 6 7 8 9) ", "é🎉 me@example.org 10.0.0.1",
            "1" * 5000, "a" * 50_000 + "@b.cd", "+4111 1111 1111 1111 5500000000000004 a.1.2.3.4@1.2.3.4", "12 34 " * 3000]


def plain_spans(text):
    out = [("email", m.span()) for m in re.finditer(r"(?<![A-Za-z0-9._%+-]{200})[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))] \
        if len(text) != 5000 else []
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            d = [int(x) for x in m[0] if x in "0123456789"]
            check = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d)))
            if low <= len(d) <= high and (kind == "phone" or check % 10 == 0):
                out.append((kind, m.span()))
    return sorted((a, personal.KINDS.index(k), b) for k, (a, b) in out)


def test_personal_rules_against_plain_patterns():
    for text in PERSONAL[1:]:
        if len(text) < 50_000:
            assert personal.rule_spans(text) == plain_spans(text), text[:60]
    assert personal.rule_spans(PERSONAL[10]) == [(0, 0, 50_005)]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1.@-+ (é29."), 30))
        assert personal.rule_spans(text) == plain_spans(text), text


def test_personal_model_on_held_out_spans(spark):
    rng = np.random.default_rng(3)

    def card():
        head = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return head + next(str(c) for c in range(10) if personal.luhn(head + str(c)))

    makers = [lambda: f"u{rng.integers(99)}@site{rng.integers(99)}.org", lambda: ".".join(map(str, rng.integers(0, 256, 4))), card,
              lambda: "+" + " ".join(map(str, rng.integers(100, 999, 4))), lambda: str(rng.integers(1, 5000)), lambda: f"v{rng.integers(9)}.{rng.integers(9)}"]
    made = [makers[i % 6]() for i in range(600)]
    weights = personal.fit(made[:400])
    right = wrong = missed = 0
    for text in made[400:]:
        cuts, spans, rows = personal.candidates(text)
        found = {(cuts[i], k, cuts[j]) for i, j, k in personal.best_spans(len(cuts) - 1, spans, rows @ weights)} if spans else set()
        gold = set(personal.apart(personal.rule_spans(text)))
        right, wrong, missed = right + len(found & gold), wrong + len(found - gold), missed + len(gold - found)
    assert right > 0.95 * (right + missed) and right > 0.95 * (right + wrong)
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(PERSONAL)], "doc_id long, text string, spans string")
    for r in personal.find_personal(docs, weights).collect():
        base = [(s["start"], personal.KINDS.index(s["kind"]), s["end"]) for s in r.spans if s["base"]]
        assert base == personal.rule_spans(PERSONAL[r.doc_id] or "")
        assert all(s["end"] <= t["start"] for s, t in zip(r.spans, r.spans[1:]) if not (s["base"] and t["base"]))


def test_languages_of_held_out_texts(spark):
    """Texts made up from each language's commonest words."""
    words = {"en": "the and of to in is that with was for", "fr": "le la les des une est dans pour que avec",
             "de": "der die das und ist nicht mit ein auf für", "es": "el los las una es por con para del como"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang, f"host{i % 7}") for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.train(docs.where("doc_id < 160"))
    found = language.identify(docs.where("doc_id >= 160"), model, "doc_id").join(docs, "doc_id")
    assert found.where("language = lang and accepted").count() >= 0.95 * 80
    odd = [(0, None, None, None, None), (1, "", "fr-CA", "a.fr", "fr"), (2, "", None, None, None), (3, "0xFF 77#9 " * 50, None, None, None),
           (4, "und", "de", "b.de", "de"), (5, "the and of that was " * 50_000, "de", None, "x")]
    tried = spark.createDataFrame(odd, "id long, text string, said string, host string, suffix string")
    got = {r.id: r for r in language.identify(tried, model, "id", declared="said", host="host", suffix="suffix").collect()}
    assert len(got) == 6 and not got[0].accepted and not got[2].accepted and not got[3].accepted
    assert got[1].language == "fr" and got[5].language == "en"
    assert language.identify(tried.where("false"), model, "id").count() == 0


def test_rare_languages_are_known_in_a_large_corpus(spark):
    """Texts of random made-up words, most of them in one language and few in forty others."""
    rng = np.random.default_rng(4)
    own = {f"l{k}": ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(12)] for k in range(41)}
    langs = ["l0"] * 3000 + [f"l{k}" for k in range(1, 41) for _ in range(3)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(own[x], 30)), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    model = language.train(docs, sample=100)
    assert set(model) == set(own)
    found = language.identify(docs.where("lang != 'l0'"), model, "doc_id", declared="lang").join(docs, "doc_id")
    assert found.where("accepted and language = lang and text_language = lang").count() == 120


def test_page_text_drops_markup(spark):
    html = "<html><style>p{}</style><script>var a='</p>';\n</script><p>One&amp;two<!-- x --></p>"
    row = spark.createDataFrame([(html,)], "html string").select(queries.page_text(F.col("html")).alias("t")).first()
    assert row.t.split() == ["One", "two"]


def test_digests_of_whole_tables(spark, tmp_path):
    """Digest columns worked out by hand for three made-up texts."""
    texts = {1: None, 2: "mail a.b@c.de or 10.0.0.1, call +49 30 1234567", 3: "é x@y.zz"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    base = {1: "", 2: "email:5:13,ip:17:25,phone:32:46", 3: "email:2:8"}
    assert {i: r.base_sha256 for i, r in got.items()} == {i: hashlib.sha256(x.encode()).hexdigest() for i, x in base.items()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [(0, 0, 0, 0), (1, 1, 0, 1), (1, 0, 0, 0)]
    packed = [r for r in queries.packed_sequences(spark, str(tmp_path)).collect() if r.doc_id == 1]
    assert [(r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed] == [(0, 1, binascii.crc32(b"\1\0\0\0"), 1)]


def test_best_spans_against_all_segmentations():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 7))
        spans = [(i, j) for i in range(n) for j in range(i + 1, n + 1) if rng.random() < 0.7]
        if not spans:
            continue
        scores = rng.normal(0, 2, (len(spans), 3))

        def top(at):
            """The highest score of any segmentation of what follows ``at``."""
            choices = [max(scores[k]) + top(j) for k, (i, j) in enumerate(spans) if i == at]
            return 0.0 if at == n else max([top(at + 1), *choices])

        found = personal.best_spans(n, spans, scores)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
        assert abs(sum(scores[spans.index((i, j)), kind] for i, j, kind in found) - top(0)) < 1e-9
