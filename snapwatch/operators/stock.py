"""Reading shop responses into one stock verdict per poll.

A stock poll may land a proxy page, variation feeds per site and a direct
page.  Each status-200 response gets a verdict by its source's reading rule
(``stock_verdicts``); the poll then takes the verdict of its highest-ranked
usable response (``best_source``).  Both steps are partial aggregations keyed
by response or poll, so no window over a whole watch is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.sources import feeds

# Variation sites a collector asks for each product, in asking order.
VARIATION_SITES = ["site-1", "site-2"]


def product_keys(watches: DataFrame) -> DataFrame:
    """Product id (last path segment before '.html') and colour code of each stock watch URL."""
    w = watches.where(F.col("kind") == "stock")
    path = F.try_parse_url("url", F.lit("PATH"))
    pid = F.nullif(F.regexp_extract(F.coalesce(path, F.col("url")), r"([^/]+)\.html$", 1), F.lit(""))
    color = F.try_parse_url("url", F.lit("QUERY"), F.concat(F.lit("dwvar_"), pid, F.lit("_color")))
    return w.select("watch_id", pid.alias("product_id"), color.alias("color_code"))


def matched_variants(variants: DataFrame, watches: DataFrame) -> DataFrame:
    """Variants whose colour (lower case) and size (upper case) equal the watch's.

    No trimming; a watch with a null size matches nothing.
    """
    w = watches.where(F.col("kind") == "stock").select(
        "watch_id", F.col("color").alias("w_color"), F.col("size").alias("w_size"))
    hit = (F.lower(F.col("color")) == F.lower(F.col("w_color"))) & \
          (F.upper(F.col("size")) == F.upper(F.col("w_size")))
    return (variants.join(w, "watch_id").where(hit)
            .select("watch_id", "poll_ts", "source", "seq", "block_pos", "var_pos", "in_stock"))


def stock_verdicts(responses: DataFrame, watches: DataFrame) -> DataFrame:
    """One verdict per distinct status-200 stock response of a stock watch.

    Proxy pages take the first match in page order; direct pages the first
    match of the last block holding one; variation feeds the first value of
    the last ``size`` attribute equal to the watch size ignoring case, read
    as its ``selectable`` flag.  Without a match the response is out of stock.
    """
    stock_w = watches.where(F.col("kind") == "stock")
    responses = (responses.where(F.col("source").startswith("stock_") & (F.col("status") == 200))
                 .join(stock_w.select("watch_id"), "watch_id", "left_semi"))
    key = ["watch_id", "poll_ts", "source", "seq"]

    variants = feeds.product_variants(responses)
    page_pick = F.when(F.col("source") == "stock_proxy", F.struct("block_pos", "var_pos")) \
        .otherwise(F.struct((-F.col("block_pos")).alias("block_pos"), "var_pos"))
    pages = matched_variants(variants, watches).groupBy(*key).agg(
        F.min_by("in_stock", page_pick).alias("v_in_stock"))

    sizes = stock_w.select("watch_id", F.col("size").alias("w_size"))
    options = (feeds.variation_options(responses).join(sizes, "watch_id")
               .where(F.upper(F.col("size")) == F.upper(F.col("w_size")))
               .withColumn("source", F.lit("stock_variation")))
    opt = options.groupBy(*key).agg(
        F.min_by("selectable", F.struct((-F.col("attr_pos")).alias("a"), F.col("val_pos"))).alias("v_in_stock"))

    found = pages.unionByName(opt)
    return (responses.select(*key).distinct().join(found, key, "left")
            .select(*key, F.col("v_in_stock").isNotNull().alias("matched"),
                    F.coalesce("v_in_stock", F.lit(False)).alias("in_stock")))


def best_source(responses: DataFrame, watches: DataFrame) -> DataFrame:
    """Verdict of each stock poll from its highest-ranked usable response.

    Rank 1 is any status-200 proxy page (even without a match, which reads as
    out of stock), rank 2 a variation feed that found the size (lowest seq
    first), rank 3 the first status-200 direct page.  A poll with none failed.
    """
    v = stock_verdicts(responses, watches)
    rank = (F.when(F.col("source") == "stock_proxy", 1)
            .when((F.col("source") == "stock_variation") & F.col("matched"), 2)
            .when(F.col("source") == "stock_direct", 3))
    top = (v.withColumn("rank", rank).where(F.col("rank").isNotNull())
           .groupBy("watch_id", "poll_ts")
           .agg(F.min(F.struct("rank", "seq", "source", "in_stock")).alias("t")))
    stock_polls = (responses.where(F.col("source").startswith("stock_"))
                   .join(watches.where(F.col("kind") == "stock").select("watch_id"), "watch_id", "left_semi")
                   .select("watch_id", "poll_ts").distinct())
    return (stock_polls.join(top, ["watch_id", "poll_ts"], "left")
            .select("watch_id", "poll_ts", F.col("t").isNotNull().alias("ok"),
                    F.col("t.source").alias("source"), F.col("t.seq").alias("seq"),
                    F.col("t.in_stock").alias("in_stock")))
