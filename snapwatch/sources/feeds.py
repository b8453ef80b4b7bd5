"""Rows of the feeds and shop pages in responses, and of saved tracker documents.

Each function takes responses as ``sources.responses`` reads them and gives one row per
extracted row, with its place in the source (``pos``), so that later aggregations can
restore the source's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch import schemas
from snapwatch.sources.captures import json_object, once
from snapwatch.sources.responses import product_group, script_blocks

IN_STOCK = ["http://schema.org/InStock"]


def slot_rows(responses: DataFrame, courses: DataFrame) -> DataFrame:
    """Tee times of ok course feeds (seq 1 to 3), labelled with the course name.

    The course dimension is a handful of rows; the planner broadcasts it by
    its measured size (``spark.sql.autoBroadcastJoinThreshold``) and falls back
    to a shuffle join should it ever outgrow that.
    """
    rows = responses.where(F.col("source") == "slots").select(
        "watch_id", "poll_ts", "scope", "seq", "course", F.posexplode("times").alias("pos", "rtime"))
    return rows.join(courses.dropDuplicates(["course"]), "course").select(
        "watch_id", "poll_ts", "scope", "seq", "course", "course_name", "pos", "rtime")


def _showings(responses: DataFrame, source: str) -> DataFrame:
    rows = responses.where(F.col("source") == source).select("watch_id", "poll_ts", F.posexplode("showings").alias("pos", "s"))
    return rows.select("watch_id", "poll_ts", "pos", "s.kind", "s.start", "s.title")


def showtimes_a(responses: DataFrame) -> DataFrame:
    """Feed A showtimes: screen kind and 'HH:mm' start, empty start times dropped."""
    return _showings(responses, "feed_a").where("start is not null").drop("title")


def showtimes_b(responses: DataFrame) -> DataFrame:
    """Feed B showtimes: screen kind, start time and title, all as given."""
    return _showings(responses, "feed_b")


def jsonld_blocks(captures: DataFrame) -> DataFrame:
    """ProductGroup JSON-LD blocks of status-200 shop pages in ``captures``, numbered in page order.

    Every exactly written ``<script type="application/ld+json">`` element gets
    a ``block_pos``; blocks that are not a JSON object of ``@type``
    ProductGroup are then dropped without renumbering.
    """
    pages = captures.where(F.col("source").isin("stock_proxy", "stock_direct") & (F.col("status") == 200))
    blocks = pages.select("watch_id", "poll_ts", "source", "seq", F.posexplode(script_blocks(F.col("body"))).alias("block_pos", "block"))
    return once(blocks.where(product_group(F.col("block"))), "block_pos")


def product_variants(responses: DataFrame, in_stock_values=IN_STOCK) -> DataFrame:
    """One row per ``hasVariant`` element; missing colour, size or availability become ''."""
    return responses.select("watch_id", "poll_ts", "source", "seq", F.explode("variants").alias("v")).select(
        "watch_id", "poll_ts", "source", "seq", "v.*", F.col("v.availability").isin(*in_stock_values).alias("in_stock"))


def variation_options(responses: DataFrame) -> DataFrame:
    """Size options of variation feeds with their ``selectable`` flag (false if missing)."""
    return responses.where(F.col("source") == "stock_variation").select(
        "watch_id", "poll_ts", "seq", F.explode("options").alias("o")).select("watch_id", "poll_ts", "seq", "o.*")


def card_state_rows(card_saves: DataFrame) -> DataFrame:
    """One row per owner and card of the saved tracker documents.

    Null, empty, truncated or otherwise invalid documents give no rows; of a card
    entered twice the last entry counts; ``used`` defaults to 0 and ``off_ids`` to [].
    """
    entries = F.map_entries(F.from_json("doc", schemas.CARD_DOC))
    docs = card_saves.where(json_object(F.col("doc"))).select("owner_id", entries.alias("entries"))
    later = lambda i: F.slice("entries", i + 2, F.size("entries"))
    last = F.filter("entries", lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"]))
    docs = docs.select("owner_id", F.explode(last).alias("e")).select("owner_id", F.col("e.key").alias("card_id"), F.col("e.value").alias("s"))
    return docs.select(
        "owner_id", "card_id",
        F.coalesce(F.col("s.used"), F.lit(0).cast("bigint")).alias("used"),
        F.coalesce(F.col("s.offIds"), F.array().cast("array<string>")).alias("off_ids"))
