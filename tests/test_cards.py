"""Card edits replayed in batch and folded by the stream's order-free state, on a worked example."""

import datetime as dt

import pytest

from snapwatch.operators import periods, targets
from snapwatch.sources.tables import Lake
from snapwatch.streaming import cards

from conftest import data_dir

AT = dt.datetime(2026, 3, 5, 9, 0)

# A made-up edit log of one owner's card "a".
EDITS = [
    (1, "set_used", "a", None, "10"),
    (2, "toggle", "a", "s1", None),
    (3, "reset", None, None, None),
    (4, "set_used", "a", None, "20"),
    (5, "set_used", "a", None, "30"),
    (6, "toggle", "a", "s1", None),
    (7, "toggle", "a", "s2", None),
    (8, "toggle", "a", "s1", None),
]
SCHEMA = ("owner_id bigint, seq bigint, op string, card_id string, payment_id string, "
          "raw_value string, event_ts timestamp_ntz")


def _events(spark, rows):
    return spark.createDataFrame([(1, s, op, c, p, v, AT) for s, op, c, p, v in rows], SCHEMA)


def _cards(spark):
    return spark.createDataFrame([(1, "a", "A", 400000, None)],
                                 "owner_id bigint, card_id string, name string, target bigint, note string")


def test_batch_replay(spark):
    state = targets.replayed_card_state(_cards(spark), _events(spark, EDITS))
    got = [(r["used"], list(r["off_ids"])) for r in state.collect()]
    assert got == [(30, ["s2"])]


def test_order_free_fold_in_any_arrival_order(spark):
    empty = [spark.createDataFrame([], s) for s in (cards.RESETS, cards.SPENDS, cards.TOGGLES)]
    # Newest edits first, the reset last, and one edit delivered twice.
    waves = [EDITS[4:], EDITS[:2] + [EDITS[5]], [EDITS[2], EDITS[3]]]
    state = empty
    for wave in waves:
        state = list(cards.fold_edits(targets.distinct_events(_events(spark, wave)), *state))
    got = [(r["used"], list(r["off_ids"])) for r in cards.card_state(*state).collect()]
    assert got == [(30, ["s2"])]


def test_amounts_near_the_limit_harm_nobody(spark):
    # Made-up payments: one card's sum does not fit 64 bits.
    big = 2**63 - 1
    cards_table = spark.createDataFrame([(1, "a", "A", 100, None), (1, "b", "B", 100, None)], "owner_id bigint, card_id string, name string, target bigint, note string")
    scheduled = spark.createDataFrame([(1, "a", "p", "x", big), (1, "a", "q", "x", big), (1, "b", "p", "x", 30)],
                                      "owner_id bigint, card_id string, payment_id string, label string, amount bigint")
    state = spark.createDataFrame([(1, "a", big, []), (1, "b", 20, [])], "owner_id bigint, card_id string, used bigint, off_ids array<string>")
    got = {r["card_id"]: (r["total"], r["remaining"], r["progress"], r["done"]) for r in targets.card_progress(cards_table, scheduled, state).collect()}
    assert got == {"a": (None, 0, 100.0, True), "b": (50, 50, 50.0, False)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_periods_agree_with_the_replayed_state(spark, folder):
    lake = Lake(spark, str(data_dir() / folder))
    rows = periods.period_attainment(lake.cards, lake.scheduled, lake.card_events, block=3).collect()
    whole = periods.period_attainment(lake.cards, lake.scheduled, lake.card_events).collect()
    assert sorted(map(str, rows)) == sorted(map(str, whole)) and any(r["closed_ts"] for r in rows)
    now = {(r["owner_id"], r["card_id"]): (r["used"], r["scheduled"], r["remaining"], r["progress"], r["done"]) for r in rows if r["closed_ts"] is None}
    state = targets.replayed_card_state(lake.cards, lake.card_events)
    want = targets.card_progress(lake.cards, lake.scheduled, state).collect()
    assert now == {(r["owner_id"], r["card_id"]): (r["used"], r["scheduled"], r["remaining"], r["progress"], r["done"]) for r in want}
