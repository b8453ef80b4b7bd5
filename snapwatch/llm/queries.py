"""The corpus jobs: each applies one operator to a whole stored table.

Every job takes the session and the folder that holds the tables, and returns
the operator's result with the digest columns that other systems compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwatch.llm import archives, language, leaks, licences, packing, passages, personal, ranking, runs, similar_documents as documents, similar_lines as lines, topk, urls
from snapwatch.sources.state import passing_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 2048 tokens, with a checksum of their ids."""
    packed = packing.pack_by_powers(_table(spark, root, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def page_text(html) -> F.Column:
    """The visible text of a page, its language apart: scripts, styles, comments and tags go."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&[a-zA-Z0-9#]{1,8};", " ")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every web page.

    Documents declare a language and a source.  Pages declare one in their markup
    and have a host with an address suffix.  One text model serves both.
    """
    docs, pages = _table(spark, root, "documents"), _table(spark, root, "pages")
    model = language.train(docs)
    of_docs = language.identify(docs, model, "doc_id", declared="lang", host="source")
    host = urls.host_of(F.col("url"))
    seen = pages.select(
        "page_id", page_text(F.col("html")).alias("text"), host.alias("host"),
        F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-zA-Z-]+)", 1), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"))
    of_pages = language.identify(seen, model, "page_id", declared="declared", host="host", suffix="suffix")
    return of_docs.unionByName(of_pages, allowMissingColumns=True)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return licences.scan_licences(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, root, "documents")
    found = personal.find_personal(docs, personal.train(docs))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal.KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return topk.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allowed and blocked pages by their URLs."""
    return urls.judge_urls(_table(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among those it is linked with by near-equal text."""
    return documents.link_documents(_table(spark, root, "documents"))


def similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that nearly repeats an earlier one, by document and line number."""
    return lines.repeated_lines(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of benchmark items in documents."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    return passages.remove_repeats(_table(spark, root, "documents")).drop("kept")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the longest, and digests of all runs and of the text without them."""
    found = runs.find_runs(docs)
    # The longest run; of equally long ones the first, then that with the shortest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = top["length"], -top["col2"], -top["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from WARC archives, found by its URL."""
    pages = _table(spark, root, "pages")
    folder = passing_dir(spark, "archives")
    archives.write_archives(pages, folder, date="2026-03-01T00:00:00Z")
    found = archives.find_captures(spark, folder, pages.select(archives.address(F.col("url"), F.col("page_id")).alias("url")))
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
