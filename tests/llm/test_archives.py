"""Archives: every page comes back whole, by its URL, on pages made up for the test."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from snapwatch.llm import archives


def made_up_pages():
    rng = random.Random(4)
    shared = ["<p>" + "é" * n + "</p>" for n in (400, 496, 497, 5000)]
    pages = [(i, f"http://{rng.choice(('a', 'b', 'c.a'))}.example.{rng.choice(('com', 'net'))}/{rng.randrange(9)}?q={i % 3}",
              rng.choice([*shared, f"<b>{i}</b>" * rng.randrange(400)])) for i in range(400)]
    return pages + [(400, "http://hot.example.com/", shared[3] * 9), (401, "http://HOT.example.com/", None), (402, None, shared[3]), (403, "", ""),
                    (404, "no scheme", shared[1]), (405, "http://x.org/a b\r\nWARC-Type: junk", "\x00\r\n\r\n" * 300), (405, "http://x.org/a b\r\nWARC-Type: junk", "\x00\r\n\r\n" * 300)]


def test_all_pages_come_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LINES", 7)
    pages = made_up_pages()
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, name string").repartition(5)
    folder = str(tmp_path / "warc")
    archives.write_archives(table, folder, "2026-03-01T00:00:00Z")
    found = archives.find_captures(spark, folder, table.select(archives.address(F.col("url"), F.col("page_id")).alias("url"))).collect()

    top = {}
    for i, _, html in pages:
        top[html] = max(i, top.get(html, 0))
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        first = top[html] if len(body) >= 1000 and top[html] != i else None
        want.append((f"urn:page:{i}", len(body), hashlib.sha1(body).hexdigest(), "response" if first is None else "revisit", first and f"urn:page:{first}", None if first else body))
    have = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    tidy = lambda rows: sorted((*r[:4], r[4] or "", r[5] or b"") for r in rows)
    assert tidy(have) == tidy(want)
    assert sum(r[3] == "revisit" for r in have) > 50


def test_lookup_of_single_urls_and_the_file_format(spark, tmp_path):
    pages = made_up_pages()
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    archives.write_archives(table, folder, "2026-03-01T00:00:00Z")
    asked = spark.createDataFrame([("http://hot.EXAMPLE.com/",), ("http://hot.example.com/",), ("http://gone.example.com/",), (None,)], "url string")
    got = archives.find_captures(spark, folder, asked).collect()
    assert sorted(r.record_id for r in got) == ["urn:page:400", "urn:page:401"] and {r.key for r in got} == {"com,example,hot)/"}

    # Read as one stream, an archive is a row of records with exact lengths.
    kinds, digests = [], 0
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(x.split(": ", 1) for x in lines)
            n = int(fields["Content-Length"])
            assert version == "WARC/1.1" and rest[n:n + 4] == b"\r\n\r\n"
            kinds.append(fields["WARC-Type"])
            if kinds[-1] == "response":
                body = rest[:n].partition(b"\r\n\r\n")[2]
                assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
                digests += 1
            data = rest[n + 4:]
    assert digests and len(kinds) - kinds.count("warcinfo") == len(pages)


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(table, str(tmp_path / "warc"), "2026-03-01T00:00:00Z")
    assert archives.find_captures(spark, str(tmp_path / "warc"), table).count() == 0
