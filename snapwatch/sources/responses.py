"""Landed responses with what their bodies say, each body read once.

Every job works on rows of web pages and feeds, and parsing them is the costly part.
``responses`` turns ``captures`` into one narrow row per distinct response: its outcome
and the extracted rows as an array.  Bodies end here.  Jobs that use the same responses
in several places write this table once (``sources.state.stage``) or keep it as a store
that grows by daily loads (``plans.loads``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwatch import schemas
from snapwatch.functions import hhmm_to_clock
from snapwatch.sources import html
from snapwatch.sources.captures import CAPTURE_KEY, classify_captures, json_object

BOARD = ("board",)
FEEDS = ("slots", "feed_a", "feed_b")
STOCK = ("stock_proxy", "stock_variation", "stock_direct")

# A JSON-LD block exactly as the shop writes it: this tag, no other attributes.
JSONLD_SCRIPT = r'(?s)<script type="application/ld\+json">(.*?)</script>'


def script_blocks(body: Column) -> Column:
    """Contents of all exactly written JSON-LD script elements, in page order."""
    return F.regexp_extract_all(body, F.lit(JSONLD_SCRIPT), 1)


def product_group(block: Column) -> Column:
    """Whether a block is a JSON object of ``@type`` ProductGroup."""
    return F.coalesce((F.get_json_object(block, "$['@type']") == "ProductGroup") & json_object(block), F.lit(False))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _slots(body: Column) -> Column:
    return F.transform(F.from_json(body, schemas.SLOT_FEED)["data"], lambda s: _text(s["rtime"]))


def _showings_a(body: Column) -> Column:
    none = F.lit(None).cast("string")
    clock = lambda t: F.when(t != "", hhmm_to_clock(t))
    return F.transform(F.from_json(body, schemas.FEED_A)["data"], lambda s: F.struct(
        s["tcscnsGradNm"].alias("kind"), clock(s["scnsrtTm"]).alias("start"), none.alias("title")))


def _showings_b(body: Column) -> Column:
    return F.transform(F.from_json(body, schemas.FEED_B)["megaMap"]["movieFormList"], lambda s: F.struct(
        s["theabKindCd"].alias("kind"), s["playStartTime"].alias("start"), s["movieNm"].alias("title")))


def _variants(body: Column) -> Column:
    def of_block(block, i):
        rows = F.transform(F.from_json(block, schemas.PRODUCT_GROUP)["hasVariant"], lambda v, j: F.struct(
            i.alias("block_pos"), j.alias("var_pos"), _text(v["color"]).alias("color"), _text(v["size"]).alias("size"),
            _text(v["offers"]["availability"]).alias("availability")))
        return F.when(product_group(block), rows)

    return F.flatten(F.filter(F.transform(script_blocks(body), of_block), lambda rows: rows.isNotNull()))


def _options(body: Column, attribute: str = "size") -> Column:
    def of_attribute(a, i):
        rows = F.transform(a["values"], lambda o, j: F.struct(
            i.alias("attr_pos"), j.alias("val_pos"), _text(o["displayValue"]).alias("size"), F.coalesce(o["selectable"], F.lit(False)).alias("selectable")))
        return F.when(a["attributeId"] == attribute, rows)

    attributes = F.from_json(body, schemas.VARIATION_FEED)["product"]["variationAttributes"]
    return F.flatten(F.filter(F.transform(attributes, of_attribute), lambda rows: rows.isNotNull()))


def responses(captures: DataFrame, *sources: str) -> DataFrame:
    """One row per distinct response of ``sources`` (all, if none is named), as in ``schemas.RESPONSES``.

    Only usable bodies are read: ``cells`` of status-200 board pages after the first,
    ``times`` of ok course feeds, ``showings`` of ok cinema feeds, ``variants`` of
    status-200 shop pages and ``options`` of variation feeds.  The other arrays are null.
    """
    wanted = sources or BOARD + FEEDS + STOCK
    native = [s for s in wanted if s not in BOARD]
    found = None
    if native:
        source, ok, body = F.col("source"), F.col("ok"), F.col("body")
        c = classify_captures(captures.where(source.isin(*native)))
        read = {
            "times": [(("slots",), ok & F.col("seq").between(1, 3), _slots)],
            "showings": [(("feed_a",), ok, _showings_a), (("feed_b",), ok, _showings_b)],
            "variants": [(("stock_proxy", "stock_direct"), F.col("status") == 200, _variants)],
            "options": [(("stock_variation",), ok, _options)],
        }
        columns = {"cells": F.lit(None)}
        for name, rules in read.items():
            columns[name] = F.lit(None)
            for of, usable, parse in rules:
                if set(of) & set(native):
                    columns[name] = F.when(source.isin(*of) & usable, parse(body)).otherwise(columns[name])
        found = c.select(*[columns[f.name].cast(f.dataType).alias(f.name) if f.name in columns else F.col(f.name) for f in schemas.RESPONSES])
    if set(wanted) & set(BOARD):
        pages = html.with_cells(classify_captures(captures.where(F.col("source").isin(*BOARD))))
        pages = pages.select(*[F.col(f.name) if f.name in pages.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RESPONSES])
        found = pages if found is None else found.unionByName(pages)
    return found.dropDuplicates(CAPTURE_KEY)
