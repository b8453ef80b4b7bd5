"""Extraction and alerts on small made-up responses, with the expected values worked out by hand."""

import datetime as dt
import json

from snapwatch import schemas
from snapwatch.operators import stock
from snapwatch.plans import alerts, history
from snapwatch.sources import feeds
from snapwatch.sources.captures import classify_captures
from snapwatch.sources.responses import responses

POLL = dt.datetime(2026, 3, 2, 9, 0)
TARGET = dt.date(2026, 3, 20)
HOURS = ["06:", "07:", "08:", "09:", "11:"]


def watch(watch_id, kind, **kw):
    row = {"watch_id": watch_id, "owner_id": 1, "kind": kind, "target_date": TARGET, "url": "u",
           "name": "W", "color": None, "size": None, "phrase": None, "kinds": None, "weekdays": None,
           "hours": None, "banned": None}
    row.update(kw)
    return row


def captures(spark, rows):
    """Rows of (watch_id, source, seq, status, body[, scope, course]) landed at one poll time."""
    full = []
    for r in rows:
        w, source, seq, status, body = r[:5]
        scope = r[5] if len(r) > 5 else None
        course = r[6] if len(r) > 6 else None
        full.append((w, POLL, scope, source, seq, course, "u", status, body, POLL))
    return spark.createDataFrame(full, schemas.CAPTURES)


def watches(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.WATCHES)


def no_baselines(spark):
    return spark.createDataFrame([], schemas.BASELINES)


def board_page(*rows, header=True):
    trs = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    head = "<tr><th>no</th><th>date</th></tr>" if header else ""
    return f"<html><table>{head}{trs}</table></html>"


# Made-up board posts: cell 1 is the date, 3 the time, 6 the content.
GOOD = ["1", "2026-03-06", "East", "07:10", "2", "open", "join us"]


def board_watch():
    return watch(10, "board", weekdays=[4, 5, 6], hours=HOURS, banned=["couples"])


def test_board_row_kept_and_rendered(spark):
    page = board_page(GOOD, ["1", "2026-03-09", "East", "07:10", "2", "open", "join us"],
                      ["1", "2026-03-06", "East", "10:10", "2", "open", "join us"],
                      ["1", "2026-03-06", "East", "07:10", "2", "open", "couples only"])
    c = responses(captures(spark, [(10, "board", 0, 200, "<ul></ul>"), (10, "board", 1, 200, page)]))
    polls, items = history.board_history(c, watches(spark, board_watch()))
    assert [r["ok"] for r in polls.collect()] == [True]
    assert [r["item"] for r in items.collect()] == ["2026-03-06 금 East 07:10 2 open join us"]


def test_board_rows_are_never_broadcast(spark):
    c = responses(captures(spark, [(10, "board", 1, 200, board_page(GOOD))]))
    found = history.board_matches(history.board_rows(c), watches(spark, board_watch()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "BroadcastExchange" not in plan
    assert found.count() == 1


def test_board_cell_text_and_failures(spark):
    nested = ["1", "2026-03-06", "<b> a </b> b ", "07:10", "2", "open", "join us"]
    ok = responses(captures(spark, [(10, "board", 1, 200, board_page(nested))]))
    rows = history.board_rows(ok).collect()
    assert rows[0]["cells"][2] == "ab" and rows[0]["weekday"] == 4

    for bad in (["only one cell"], ["1", "2026-13-40", "East", "07:10", "2", "open", "join us"]):
        c = responses(captures(spark, [(10, "board", 1, 200, board_page(GOOD, bad))]))
        polls, _ = history.board_history(c, watches(spark, board_watch()))
        assert [(r["ok"], r["reason"]) for r in polls.collect()] == [(False, "bad_row")]


def test_pager_labels(spark):
    from snapwatch.sources import html
    body = ('<ul><li><span class="page-text">1</span></li><li><span class="page-text">2</span></li>'
            '<li><span class="page-text">3</span></li></ul>')
    c = classify_captures(captures(spark, [(10, "board", 0, 200, body), (11, "board", 0, 200, "<p>none</p>")]))
    got = sorted((r["watch_id"], r["page"]) for r in html.pager_labels(c).collect())
    assert got == [(10, 0), (10, 1), (10, 2)]


def test_slot_feed(spark):
    day = dt.date(2026, 3, 7)
    feed = json.dumps({"code": 200, "data": [{"rtime": "06:30"}, {"rtime": "10:00"}, {}]})
    as_text = json.dumps({"code": "200", "data": [{"rtime": "06:30"}]})
    courses = spark.createDataFrame([(1, "North"), (2, "South")], schemas.COURSES)
    c = classify_captures(captures(spark, [(20, "slots", 1, 200, feed, day, 1),
                                           (20, "slots", 2, 200, as_text, day, 2)]))
    assert sorted(r["reason"] for r in c.collect()) == ["feed_error", "ok"]
    w = watches(spark, watch(20, "slots", hours=HOURS))
    got = alerts.slot_alerts(captures(spark, [(20, "slots", 1, 200, feed, day, 1)]), w, courses, no_baselines(spark))
    assert [r["message"] for r in got.collect()] == ["06:30: North 2026-03-07 opened"]


def test_screen_and_title_digests(spark):
    feed_a = json.dumps({"statusCode": 0, "statusMessage": "ok", "data": [
        {"tcscnsGradNm": "4DX", "scnsrtTm": "2510"}, {"tcscnsGradNm": "2D", "scnsrtTm": "0900"},
        {"tcscnsGradNm": "아이맥스", "scnsrtTm": "0720"}, {"tcscnsGradNm": "4DX", "scnsrtTm": ""}]})
    feed_b = json.dumps({"megaMap": {"movieFormList": [
        {"theabKindCd": "DBC", "playStartTime": "13:00", "movieNm": "Alpha"},
        {"theabKindCd": "NOR", "playStartTime": "09:00", "movieNm": "Alpha 3D"},
        {"theabKindCd": "MX4D", "playStartTime": "13:00", "movieNm": "Beta"}]}})
    w = watches(spark, watch(30, "screens_a", kinds=["아이맥스", "4DX"]),
                watch(31, "screens_b", kinds=["DBC", "MX4D"]), watch(32, "title", phrase="Alpha"))
    caps = captures(spark, [(30, "feed_a", 0, 200, feed_a), (31, "feed_b", 0, 200, feed_b),
                            (32, "feed_b", 0, 200, feed_b)])
    screens = {r["watch_id"]: r["digest"] for r in alerts.screen_alerts(caps, w, no_baselines(spark)).collect()}
    assert screens == {30: "25:10 07:20", 31: "13:00 13:00"}
    titles = [(r["full_title"], r["digest"]) for r in alerts.title_alerts(caps, w, no_baselines(spark)).collect()]
    assert titles == [("Alpha 3D", "13:00 09:00")]


def _page(*blocks):
    return "".join(f'<script type="application/ld+json">{b}</script>' for b in blocks)


def _group(*variants):
    return json.dumps({"@type": "ProductGroup", "hasVariant": list(variants)})


IN = "http://schema.org/InStock"
OUT = "http://schema.org/OutOfStock"


def _variant(size="M", availability=IN, offers=True):
    v = {"color": "Black", "size": size}
    if offers:
        v["offers"] = {"availability": availability}
    return v


def test_stock_reading_rules(spark):
    """(page, matched, proxy verdict = first match, direct verdict = first match of the last block)."""
    cases = [
        (_page(_group(_variant())), True, True, True),
        (_page(_group(_variant(availability="https://schema.org/InStock"))), True, False, False),
        (_page("{not json", json.dumps({"@type": "BreadcrumbList"}), _group(_variant())), True, True, True),
        (_page(_group(_variant()), _group(_variant(availability=OUT))), True, True, False),
        (_page(_group(_variant(availability=OUT), _variant())), True, False, False),
        (_page(_group(_variant(size="L"))), False, False, False),
        (_page(_group(_variant(offers=False))), True, False, False),
    ]
    ws, caps = [], []
    for i, (body, *_rest) in enumerate(cases):
        ws.append(watch(100 + i, "stock", target_date=None, color="black", size="m"))
        caps.append((100 + i, "stock_proxy", 0, 200, body))
        caps.append((100 + i, "stock_direct", 1, 200, body))
    verdicts = stock.stock_verdicts(responses(captures(spark, caps)), watches(spark, *ws)).collect()
    got = {(r["watch_id"], r["source"]): (r["matched"], r["in_stock"]) for r in verdicts}
    for i, (_, matched, first, last_block) in enumerate(cases):
        assert got[(100 + i, "stock_proxy")] == (matched, first), i
        assert got[(100 + i, "stock_direct")] == (matched, last_block), i


def test_source_precedence(spark):
    selectable = json.dumps({"product": {"variationAttributes": [
        {"attributeId": "size", "values": [{"displayValue": "M", "selectable": True}]}]}})
    lacks = json.dumps({"product": {"variationAttributes": [
        {"attributeId": "size", "values": [{"displayValue": "L", "selectable": True}]}]}})
    in_stock_page = _page(_group(_variant()))
    no_match_page = _page(_group(_variant(size="L")))
    ws = [watch(200 + i, "stock", target_date=None, color="black", size="m") for i in range(4)]
    caps = [
        (200, "stock_proxy", 0, 200, no_match_page), (200, "stock_variation", 1, 200, selectable),
        (201, "stock_proxy", 0, 500, None), (201, "stock_variation", 1, 200, lacks),
        (201, "stock_variation", 2, 200, selectable),
        (202, "stock_variation", 1, 404, None), (202, "stock_variation", 2, 404, None),
        (202, "stock_direct", 3, 403, None), (202, "stock_direct", 4, 200, in_stock_page),
        (203, "stock_proxy", 0, 500, None), (203, "stock_variation", 1, 404, None),
        (203, "stock_variation", 2, 404, None), (203, "stock_direct", 3, 403, None),
    ]
    best = stock.best_source(responses(captures(spark, caps)), watches(spark, *ws)).collect()
    got = {r["watch_id"]: (r["ok"], r["source"], r["in_stock"]) for r in best}
    assert got == {200: (True, "stock_proxy", False), 201: (True, "stock_variation", True),
                   202: (True, "stock_direct", True), 203: (False, None, None)}


def test_product_keys(spark):
    w = watches(spark, watch(300, "stock", url="https://shop.example/p/prod42.html?dwvar_prod42_color=0007"),
                watch(301, "stock", url="https://shop.example/p/prod43.html"))
    got = {r["watch_id"]: (r["product_id"], r["color_code"]) for r in stock.product_keys(w).collect()}
    assert got == {300: ("prod42", "0007"), 301: ("prod43", None)}


def test_variation_options_default_not_selectable(spark):
    body = json.dumps({"product": {"variationAttributes": [
        {"attributeId": "color", "values": [{"displayValue": "Black"}]},
        {"attributeId": "size", "values": [{"displayValue": "M"}, {"displayValue": "L", "selectable": True}]}]}})
    c = responses(captures(spark, [(400, "stock_variation", 1, 200, body)]))
    got = [(r["size"], r["selectable"]) for r in feeds.variation_options(c).orderBy("val_pos").collect()]
    assert got == [("M", False), ("L", True)]


def test_due_requests(spark, tmp_path):
    """Slot dates still ahead × polled courses, product × variation site, other active watches."""
    from snapwatch import jobs
    root = tmp_path / "tables"
    ws = [watch(1, "slots", owner_id=5), watch(2, "stock", target_date=None,
                                                url="https://shop.example/p/prod42.html?dwvar_prod42_color=0007"),
          watch(3, "stock", target_date=None, url="https://shop.example/p/prod43.html"),
          watch(4, "board", target_date=dt.date(2026, 3, 9)), watch(5, "title", target_date=dt.date(2026, 3, 6))]
    watches(spark, *ws).write.parquet(str(root / "watches.parquet"))
    spark.createDataFrame([(c, f"C{c}") for c in (1, 2, 3, 4)], schemas.COURSES).write.parquet(
        str(root / "courses.parquet"))
    spark.createDataFrame([(5, "ememdt", "20260305,20260310,bad")], schemas.PARAMS).write.parquet(
        str(root / "params.parquet"))
    got = sorted((r["watch_id"], r["kind"], r["request_date"], r["target"])
                 for r in jobs.due_requests_job(spark, str(root), as_of=dt.date(2026, 3, 6)).collect())
    d10 = dt.date(2026, 3, 10)
    assert got == [(1, "slots", d10, "1"), (1, "slots", d10, "2"), (1, "slots", d10, "3"),
                   (2, "stock", None, "site-1"), (2, "stock", None, "site-2"),
                   (4, "board", dt.date(2026, 3, 9), "board")]


def test_json_must_be_complete_and_may_repeat_keys(spark):
    # Deliberately corrupted feeds beside sound ones.
    bodies = {'{"code":200}': "ok", ' {"code":2e2, "data":[]} \n': "ok", '{"code":1,"code":200}': "ok", '{"code":"200"}': "feed_error", '{"code":201}': "feed_error", "[]": "feed_error",
              '[{"code":200}]': "feed_error", "200": "feed_error", '{"code":200} junk': "malformed", '{"code":200}]': "malformed", '{"code":200}}': "malformed", '{"code":200},0] junk': "malformed",
              '{"code":200': "malformed", "": "malformed", None: "malformed"}
    c = classify_captures(captures(spark, [(i, "slots", 1, 200, b) for i, b in enumerate(bodies)]))
    assert {r["body"]: r["reason"] for r in c.collect()} == bodies
    others = [("feed_a", '{"statusCode":0,"data":[{"a":1,"a":2}]}', "ok"), ("feed_a", '{"statusCode":"0"}', "feed_error"), ("feed_b", '{"megaMap":{"movieFormList":[]}}', "ok"),
              ("feed_b", '{"megaMap":{"movieFormList":{}}}', "feed_error"), ("feed_b", '{"megaMap":[]}', "feed_error"), ("stock_variation", "{}", "ok"), ("stock_variation", "[]", "feed_error"), ("stock_variation", "{}{}", "malformed")]
    c = classify_captures(captures(spark, [(i, source, 1, 200, b) for i, (source, b, _) in enumerate(others)]))
    assert [r["reason"] for r in c.orderBy("watch_id").collect()] == [x for _, _, x in others]


def test_saved_documents_with_repeated_cards_and_text_after_the_end(spark):
    docs = spark.createDataFrame([(1, POLL, '{"a":{"used":1},"b":{"used":5},"a":{"used":2,"offIds":["x"]}}'), (2, POLL, '{"a":{"used":1}} junk'), (3, POLL, "[]"), (4, POLL, None)], schemas.TABLES["card_saves"])
    assert sorted(tuple(r) for r in feeds.card_state_rows(docs).collect()) == [(1, "a", 2, ["x"]), (1, "b", 5, [])]


def test_text_nodes_are_stripped_whole(spark):
    row = ["1", "2026-03-06", " a < b ", "x &amp; y&lt; z", " p<!-- c --> q ", "<b> r </b> s", "&nbsp;t &"]
    rows = history.board_rows(responses(captures(spark, [(10, "board", 1, 200, board_page(row))])))
    assert rows.first()["cells"] == ["1", "2026-03-06", "a < b", "x & y< z", "pq", "rs", "t &"]


def test_failed_stock_polls_say_why(spark):
    feed = json.dumps({"product": {"variationAttributes": []}})
    caps = [(30, "stock_proxy", 0, 500, None), (30, "stock_variation", 1, 401, None), (31, "stock_variation", 1, 200, feed), (32, "stock_proxy", 0, 200, "<p></p>")]
    polls, _ = history.stock_history(responses(captures(spark, caps)), watches(spark, *[watch(w, "stock", color="red", size="M") for w in (30, 31, 32)]))
    assert sorted((r["watch_id"], r["ok"], r["reason"]) for r in polls.collect()) == [(30, False, "http_error"), (31, False, "no_source"), (32, True, None)]


def test_a_last_match_without_title_is_a_match(spark):
    movies = [{"theabKindCd": "X", "playStartTime": "10:00", "movieNm": t} for t in ("Alpha", None)]
    c = responses(captures(spark, [(40, "feed_b", 1, 200, json.dumps({"megaMap": {"movieFormList": movies}})), (41, "feed_b", 1, 200, json.dumps({"megaMap": {"movieFormList": movies}}))]))
    w = watches(spark, watch(40, "title", phrase=""), watch(41, "title", phrase="Beta"))
    polls, _ = history.title_history(c, w)
    got = history.resolved_titles(polls, history.title_matches(c, w), w).collect()
    assert {r["watch_id"]: (r["matched"], r["full_title"]) for r in got} == {40: (True, None), 41: (False, "Beta")}
