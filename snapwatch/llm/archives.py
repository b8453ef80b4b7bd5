"""Writing pages to WARC archives with an index, and finding them again by URL.

Pages are sorted by their URL with the host reversed (``com,example)/path``), so that
a site's pages lie together.  Every task writes one archive of separately compressed
records and, beside it, the index of that archive:

* the captures' keys and places, sorted, in compressed blocks of ``LINES`` lines;
* a sparse directory with the first key of each block.

A lookup takes the archives whose range of keys holds the URL, searches the directory
and then one block by bisection, and reads only the records' own bytes.  A payload
that several pages share is stored once; the other records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapwatch.llm.urls import host_of
from snapwatch.sources.state import stage

#: Captures in a block of the index.
LINES = 3000

#: Packed bytes of records read together, and the gap of unwanted bytes up to which two are one read.
READ, GAP = 1 << 20, 1 << 16

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "first string, last string, name string, records long"
CAPTURES = ("key string, url string, record_id string, record_type string, refers_to string, "
            "payload_bytes long, payload_digest string, payload binary")


def record_id(key: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")))


def address(url: Column, key: Column) -> Column:
    """Where a page is filed: its URL, or its record's name where it has none."""
    return F.coalesce(url, record_id(key))


def url_key(url: Column) -> Column:
    """A URL with its host lower-cased and reversed; what has no host stays as it is."""
    host = host_of(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.when(url.contains("://"), F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(url)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _member(data: bytes) -> bytes:
    """One complete gzip member."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    escaped = ((k, re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", v) if k.endswith("URI") else v) for k, v in fields.items() if v is not None)
    head = "".join(f"{k}: {v}\r\n" for k, v in escaped)
    return _member(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n")


def _page_record(name: str, url: str, body: bytes, date: str, first: tuple[str, str] | None) -> bytes:
    """A response with its payload, or a revisit of ``first`` (record and URL) without it."""
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    return _record({
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Profile": PROFILE if first else None,
        "WARC-Refers-To": f"<{first[0]}>" if first else None, "WARC-Refers-To-Target-URI": first[1] if first else None,
        "Content-Type": "application/http; msgtype=response"}, http if first else http + body)


def _parsed(member: bytes) -> dict:
    """What a page's record says, with size and digest of the whole payload."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    known = {"url": fields["WARC-Target-URI"], "record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "response":
        return known | {"refers_to": None, "payload": body, "payload_bytes": len(body), "payload_digest": hashlib.sha1(body).hexdigest()}
    return known | {"refers_to": fields["WARC-Refers-To"][1:-1], "payload": None,
                    "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                    "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()}


def _write(folder: str, date: str):
    """Rows (key, name, page, url, body, digest, refers_to, refers_url), sorted, the marks of a page before it."""
    def run(batches):
        files, root = _open(folder)
        name, archive, index, at = uuid.uuid4().hex, None, None, 0
        directory, lines = [], []
        first = last = None
        records = 0
        marks: dict = {}
        marked = None

        def close_block():
            packed = _member("\n".join(lines).encode("utf-8", "surrogatepass"))
            directory.append([json.loads(lines[0])[0], index.tell(), len(packed)])
            index.write(packed)
            lines.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                key, own, page, url, body, digest, refers_to, refers_url = (c[i].as_py() for c in batch.columns)
                if (key, own) != marked:
                    marked, marks = (key, own), {}
                if not page:
                    marks[digest] = refers_to, refers_url
                    continue
                if archive is None:
                    archive = files.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    index = files.open_output_stream(f"{root}/{name}.blocks", compression=None)
                    opening = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.UUID(name)}>", "WARC-Date": date,
                                       "WARC-Filename": f"{name}.warc.gz", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                    archive.write(opening)
                    at, first = len(opening), key
                member = _page_record(own, url, body, date, marks.get(hashlib.sha1(body).hexdigest()) if marks else None)
                archive.write(member)
                lines.append(json.dumps([key, at, len(member)]))
                at, last, records = at + len(member), key, records + 1
                if len(lines) == LINES:
                    close_block()
        if archive is not None:
            if lines:
                close_block()
            with files.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            archive.close()
            index.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, last, name, records)], names=["first", "last", "name", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 1000) -> None:
    """Write every page as a WARC record under ``folder``, a new folder that all executors reach.

    ``date`` is the time of capture, such as ``2026-03-01T00:00:00Z``.  Of pages with
    equal payloads of ``least`` bytes or more, that with the largest id holds the payload,
    and the others are revisits of it.  Null payloads are empty, and pages without a URL
    are filed under the names of their records.  Repeated rows give a record each.  The
    table ``archives`` under the folder names the files of the tasks that ended, so what a
    lost or repeated task left behind is never read.
    """
    bodies = pages.select(F.col(key).alias("id"), address(F.col(url), F.col(key)).alias("url"),
                          F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("body"))
    bodies = bodies.select(url_key(F.col("url")).alias("key"), "id", "url", "body")
    sums = stage(bodies.where(F.octet_length("body") >= least).select("key", "id", "url", F.sha1("body").alias("digest")), "payload_digests")
    groups = stage(sums.groupBy("digest").agg(F.max(F.struct("id", "url")).alias("top"), F.count("*").alias("n")).where("n > 1"), "shared_payloads")
    # At most a thousand payloads can have more than a thousandth of the pages: those are sent to every task.
    heavy = F.col("n") > (groups.agg(F.sum("n")).first()[0] or 0) / 1000
    met = sums.join(F.broadcast(groups.where(heavy).select("digest", F.col("top").alias("often"))), "digest", "left")
    revisits = (met.where("often is not null").withColumnRenamed("often", "top")
                .unionByName(met.where("often is null").drop("often").join(groups.where(~heavy).select("digest", "top"), "digest"))
                .where(~F.col("id").eqNullSafe(F.col("top.id"))))
    none = F.lit(None).cast("string")
    rows = bodies.select("key", "id", record_id(F.col("id")).alias("name"), F.lit(True).alias("page"), "url", "body",
                         none.alias("digest"), none.alias("refers_to"), none.alias("refers_url")).unionByName(
        revisits.select("key", "id", record_id(F.col("id")).alias("name"), F.lit(False).alias("page"), none.alias("url"),
                        F.lit(None).cast("binary").alias("body"), "digest", record_id(F.col("top.id")).alias("refers_to"), F.col("top.url").alias("refers_url")))
    files, root = _open(folder)
    files.create_dir(root)
    (rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id", "page").drop("id")
     .mapInArrow(_write(folder, date), ARCHIVES).write.parquet(f"{folder}/archives"))


class _Archive:
    """One archive with its index; blocks and records are read as needed."""

    def __init__(self, folder: str, name: str):
        files, root = _open(folder)
        self.data, self.blocks = (files.open_input_file(f"{root}/{name}.{x}") for x in ("warc.gz", "blocks"))
        with files.open_input_file(f"{root}/{name}.directory") as f:
            self.directory = json.loads(f.read())
        self.firsts = [x[0] for x in self.directory]
        self.held: tuple[int, list] = (-1, [])

    def block(self, i: int) -> list[list]:
        if self.held[0] != i:
            _, at, size = self.directory[i]
            text = zlib.decompress(self.blocks.read_at(size, at), 31).decode("utf-8", "surrogatepass")
            self.held = i, [json.loads(line) for line in text.split("\n")]
        return self.held[1]

    def places(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(key, start, size) of every capture of a key."""
        i = max(0, bisect_left(self.firsts, key) - 1)
        while i < len(self.firsts) and self.firsts[i] <= key:
            lines = self.block(i)
            for own, at, size in lines[bisect_left(lines, key, key=lambda x: x[0]):]:
                if own != key:
                    break
                yield own, at, size
            i += 1

    def records(self, places: list[tuple[str, int, int]]) -> Iterator[tuple[str, dict]]:
        """Parsed records at ascending places; near ones come with one read."""
        i = 0
        while i < len(places):
            j = i + 1
            while j < len(places) and places[j][1] <= places[j - 1][1] + places[j - 1][2] + GAP:
                j += 1
            low = places[i][1]
            data = self.data.read_at(places[j - 1][1] + places[j - 1][2] - low, low)
            for key, at, size in places[i:j]:
                yield key, _parsed(data[at - low:at - low + size])
            i = j


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url: str = "url") -> DataFrame:
    """Every capture of the given URLs: (key, url, record_id, record_type, refers_to, payload_bytes, payload_digest, payload).

    URLs match by their keys, so letter case in the host doesn't matter.  URLs given
    twice are looked up once; null and unknown ones find nothing.  Size and SHA-1 are
    those of the whole payload, also for revisits, whose ``payload`` is null.  The driver
    keeps the first and last key of each archive.
    """
    archives = sorted(tuple(r) for r in spark.read.schema(ARCHIVES).parquet(f"{folder}/archives").select("last", "first", "name").collect())
    lasts = [a[0] for a in archives]
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in spark.createDataFrame([], CAPTURES).schema]

    def locate(batches):
        for batch in batches:
            names, keys = [], []
            for key in batch.column(0).to_pylist():
                i = bisect_left(lasts, key)
                while i < len(archives) and archives[i][1] <= key:
                    names.append(archives[i][2])
                    keys.append(key)
                    i += 1
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(keys, pa.string())], names=["name", "key"])

    def read(batches):
        archive, name, waiting, size = None, None, [], 0

        def flush():
            rows = [{"key": key} | known for key, known in archive.records(waiting)]
            waiting.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema(fields))

        for batch in batches:
            for own, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != name:
                    if waiting:
                        yield flush()
                    archive, name = _Archive(folder, own), own
                for place in archive.places(key):
                    waiting.append(place)
                    size += place[2]
                    if size >= READ:
                        yield flush()
                        size = 0
        if waiting:
            yield flush()

    keys = urls.where(F.col(url).isNotNull()).select(url_key(F.col(url)).alias("key")).distinct()
    # As many tasks as archives: the keys are small, but the records behind them are not.
    return (keys.mapInArrow(locate, "name string, key string").repartition(len(archives) or 1, "name").sortWithinPartitions("name", "key")
            .mapInArrow(read, CAPTURES))
