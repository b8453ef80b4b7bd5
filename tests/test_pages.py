"""Reading table rows from many board pages; all pages are made up for the tests."""

import random

import pyarrow as pa

from snapwatch.sources import html


def by_parser(page):
    parser = html._TableRows()
    parser.feed(page)
    parser.close()
    return parser.rows


def test_cells_leave_in_small_pieces():
    """One large batch of pages never becomes Python objects as a whole."""
    pages = [None if i % 7 == 0 else f"<table><tr><td>{i}</td><td>a &amp; b</td></tr></table>" for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(pages)], names=["watch_id", "body"])
    out = list(html.read_cells(iter([batch])))
    assert max(b.num_rows for b in out) <= html.PAGES < 1000
    table = pa.Table.from_batches(out).to_pydict()
    assert table == {"watch_id": list(range(1000)),
                     "cells": [None if i % 7 == 0 else [[str(i), "a & b"]] for i in range(1000)]}


def test_usual_pages_are_read_without_a_parser():
    page = ('<!DOCTYPE html><html><head><title>A &amp; B</title><script src="x.js">a && b</script></head><body><!-- x --><table class="t">'
            '<tr><th>No</th></tr><tr><td>1</td><td> a <b>b</b><br/>&lt;c </td></table></body></html>')
    assert html._usual_table_rows(page) == by_parser(page) == [["1", "ab<c"]]


def test_rows_do_not_depend_on_how_a_page_is_read():
    """Random well and badly formed pages give the rows that the parser gives."""
    parts = ["<td>", "</td>", "<tr>", "</tr>", '<TD class="a b">', "<td/>", "<br/>", "a", "b &amp; c", "&lt", " ", "\n", "<", "<!-- x -->",
             "<!-- <td> -->", "<!DOCTYPE html>", "<script>", "</script>", "if (a && b)", "<title>", "</title>", "<th>", "</th>", "</table>",
             "<td a='x>y'>", "<td a=b>", '<td a="x>y">', "</", "<td a", ">", '<td a="1"b="2">', "<td\x0b>", "</td >", "<textarea>", "<?php ?>"]
    rng = random.Random(5)
    for _ in range(20_000):
        page = "<tr><td>" * rng.randint(0, 1) + "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert html.parse_table_rows(page) == by_parser(page), page


def test_a_tag_that_repeats_is_judged_once():
    """Pages share their few tags, so reading them costs little more than splitting them."""
    page = '<!doctype html><table class="t">' + "<tr><td>1</td><td>a</td></tr>" * 50 + "</table>"
    html._tag_name.cache_clear()
    assert [len(html.parse_table_rows(page)) for _ in range(20)] == [50] * 20
    assert html._tag_name.cache_info().misses == 7
