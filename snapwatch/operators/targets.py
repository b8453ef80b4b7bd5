"""Card spend against monthly targets.

Tracker edits (``card_events``) are reduced to card state (``used`` and the
switched-off payment ids) by aggregations keyed on owner and card; saved
tracker documents give the same state directly.  Progress is then a join of
three per-card frames and plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.functions import leading_integer, won

DONE_KEY = "🎉 실적 달성!"
DONE_VALUE = "완료"
NEEDED_KEY = "추가 필요 금액"


def distinct_cards(cards: DataFrame) -> DataFrame:
    return cards.dropDuplicates(["owner_id", "card_id"])


def distinct_events(card_events: DataFrame) -> DataFrame:
    """Edits landed twice agree on (owner, seq); keep one of each."""
    return card_events.dropDuplicates(["owner_id", "seq"])


def clean_amounts(card_events: DataFrame) -> DataFrame:
    """The amount each ``set_used`` edit means: the leading decimal integer of the typed text, else 0."""
    e = distinct_events(card_events).where(F.col("op") == "set_used")
    return e.select("owner_id", "seq", "card_id", leading_integer(F.col("raw_value")).alias("amount"))


def events_since_reset(card_events: DataFrame) -> DataFrame:
    """Edits after each owner's latest reset (which clears all its cards); resets themselves dropped."""
    e = distinct_events(card_events)
    last_reset = (e.where(F.col("op") == "reset").groupBy("owner_id")
                  .agg(F.max("seq").alias("reset_seq")))
    return (e.join(last_reset, "owner_id", "left")
            .where(F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
            .where(F.col("op") != "reset")
            .select("owner_id", "seq", "op", "card_id", "payment_id", "raw_value"))


def latest_spend(since: DataFrame) -> DataFrame:
    """Latest entered amount per card: entries overwrite, never add."""
    sets = since.where(F.col("op") == "set_used").withColumn("amount", leading_integer(F.col("raw_value")))
    return sets.groupBy("owner_id", "card_id").agg(
        F.max_by("amount", "seq").alias("used"), F.max("seq").alias("last_seq"))


def toggled_off(since: DataFrame) -> DataFrame:
    """Payments toggled an odd number of times."""
    return (since.where(F.col("op") == "toggle").groupBy("owner_id", "card_id", "payment_id")
            .agg(F.count(F.lit(1)).alias("n_toggles"))
            .where(F.col("n_toggles") % 2 == 1))


def replayed_card_state(cards: DataFrame, card_events: DataFrame) -> DataFrame:
    """Card state after replaying all edits: one row per known card that any edit set or toggled."""
    since = events_since_reset(card_events)
    spend = latest_spend(since).select("owner_id", "card_id", "used")
    off = (toggled_off(since).groupBy("owner_id", "card_id")
           .agg(F.array_sort(F.collect_set("payment_id")).alias("off_ids")))
    touched = spend.join(off, ["owner_id", "card_id"], "full")
    known = distinct_cards(cards).select("owner_id", "card_id")
    return (touched.join(known, ["owner_id", "card_id"], "left_semi")
            .select("owner_id", "card_id",
                    F.coalesce("used", F.lit(0).cast("bigint")).alias("used"),
                    F.coalesce("off_ids", F.array().cast("array<string>")).alias("off_ids")))


def flag_scheduled(scheduled: DataFrame, card_state: DataFrame) -> DataFrame:
    """Each scheduled payment (repeats kept) marked included unless its id is switched off."""
    st = card_state.select("owner_id", "card_id", "off_ids")
    off = F.coalesce(F.array_contains("off_ids", F.col("payment_id")), F.lit(False))
    return (scheduled.join(st, ["owner_id", "card_id"], "left")
            .select("owner_id", "card_id", "payment_id", "amount", (~off).alias("included")))


def _included_sums(cards: DataFrame, flagged: DataFrame) -> DataFrame:
    """Exact sum and count of included payments per card; 0 when there are none."""
    sums = (flagged.where("included").groupBy("owner_id", "card_id")
            .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("scheduled"), F.count(F.lit(1)).alias("n_included")))
    return (distinct_cards(cards).select("owner_id", "card_id").join(sums, ["owner_id", "card_id"], "left")
            .select("owner_id", "card_id",
                    F.coalesce("scheduled", F.lit(0).cast("decimal(38,0)")).alias("scheduled"),
                    F.coalesce("n_included", F.lit(0).cast("bigint")).alias("n_included")))


def scheduled_totals(cards: DataFrame, flagged: DataFrame) -> DataFrame:
    """Sum and count of included payments per card; a sum that does not fit 64 bits is null."""
    return _included_sums(cards, flagged).withColumn("scheduled", F.col("scheduled").try_cast("bigint"))


def attained(df: DataFrame) -> DataFrame:
    """Add ``total``, ``remaining``, ``progress`` and ``done`` from ``target``, ``used`` and ``scheduled``.

    total = used + scheduled; remaining = max(0, target - total); progress = min(100,
    total / target * 100), negative kept, null for a zero target; done when nothing
    remains and the target is positive.  Sums are decimals, since one absurd amount must
    not stop the job for everybody.
    """
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    total = exact("used") + exact("scheduled")
    remaining = F.greatest(F.lit(0).cast("decimal(38,0)"), exact("target") - total)
    ratio = F.when(F.col("target") != 0, total.cast("double") / F.col("target").cast("double") * 100.0)
    return df.withColumns({
        "total": total.cast("decimal(38,0)"), "remaining": remaining.cast("decimal(38,0)"),
        "progress": F.when(ratio.isNotNull(), F.least(F.lit(100.0), ratio)),
        "done": (remaining == 0) & (F.col("target") > 0)})


def target_progress(df: DataFrame) -> DataFrame:
    """Progress as in :func:`attained` with 64-bit amounts; one that does not fit is null."""
    fits = lambda c: F.col(c).try_cast("bigint").alias(c)
    return attained(df).select("owner_id", "card_id", "target", "used", fits("scheduled"), fits("total"), fits("remaining"), "progress", "done")


def card_progress(cards: DataFrame, scheduled: DataFrame, card_state: DataFrame) -> DataFrame:
    """Target attainment per card from a card state table; unknown cards' state is ignored."""
    c = distinct_cards(cards).select("owner_id", "card_id", "target")
    st = card_state.select("owner_id", "card_id", "used", "off_ids")
    totals = _included_sums(cards, flag_scheduled(scheduled, st))
    joined = (c.join(st, ["owner_id", "card_id"], "left")
              .join(totals, ["owner_id", "card_id"], "left")
              .withColumn("used", F.coalesce("used", F.lit(0).cast("bigint"))))
    return target_progress(joined)


def progress_statement(progress: DataFrame, as_of) -> DataFrame:
    """Report lines per card: won amounts, the done label or the amount still needed, month heading."""
    d = F.lit(as_of).cast("date")
    heading = F.concat(F.year(d).cast("string"), F.lit("년 "), F.month(d).cast("string"), F.lit("월 기준"))
    return progress.select(
        "owner_id", "card_id", heading.alias("heading"),
        won(F.col("used")).alias("used_text"),
        F.concat(F.lit("+ "), won(F.col("scheduled"))).alias("scheduled_text"),
        F.when(F.col("done"), F.lit(DONE_KEY)).otherwise(F.lit(NEEDED_KEY)).alias("status_key"),
        F.when(F.col("done"), F.lit(DONE_VALUE)).otherwise(won(F.col("remaining"))).alias("status_value"))
