"""Card progress recomputed as tracker edits arrive.

The state is kept in a form that does not depend on arrival order, so an
edit that arrives late or twice still lands in ``seq`` order:

* ``resets``  the newest reset per owner;
* ``spends``  the newest ``set_used`` per card (it counts only if it is newer
  than the owner's reset);
* ``toggles`` every toggle newer than the owner's reset, once per ``seq``.

A micro-batch folds its edits into that state, publishes it as one version,
and emits the progress of every known card an edit of the batch touched (a
reset touches all cards of its owner) to its outbox partition.  The newest
emitted row per card is its progress after every edit read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwatch.functions import leading_integer
from snapwatch.operators import targets
from snapwatch.sources.state import scratch
from snapwatch.streaming import store

RESETS = "owner_id bigint, reset_seq bigint"
SPENDS = "owner_id bigint, card_id string, seq bigint, amount bigint"
TOGGLES = "owner_id bigint, card_id string, payment_id string, seq bigint"
PROGRESS_COLS = ["owner_id", "card_id", "target", "used", "scheduled", "total", "remaining",
                 "progress", "done"]


def card_state(resets: DataFrame, spends: DataFrame, toggles: DataFrame) -> DataFrame:
    """``card_state`` rows (owner_id, card_id, used, off_ids) from the order-free state."""
    valid = F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq"))
    used = (spends.join(resets, "owner_id", "left").where(valid)
            .select("owner_id", "card_id", F.col("amount").alias("used")))
    off = (toggles.groupBy("owner_id", "card_id", "payment_id").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") % 2 == 1)
           .groupBy("owner_id", "card_id")
           .agg(F.array_sort(F.collect_set("payment_id")).alias("off_ids")))
    return (used.join(off, ["owner_id", "card_id"], "full")
            .select("owner_id", "card_id",
                    F.coalesce("used", F.lit(0).cast("bigint")).alias("used"),
                    F.coalesce("off_ids", F.array().cast("array<string>")).alias("off_ids")))


def fold_edits(edits: DataFrame, resets: DataFrame, spends: DataFrame, toggles: DataFrame):
    """Fold distinct ``edits`` into the state; returns the three new state frames."""
    new_resets = (resets.unionByName(
        edits.where(F.col("op") == "reset").select("owner_id", F.col("seq").alias("reset_seq")))
        .groupBy("owner_id").agg(F.max("reset_seq").alias("reset_seq")))
    sets = edits.where(F.col("op") == "set_used").select(
        "owner_id", "card_id", "seq", leading_integer(F.col("raw_value")).alias("amount"))
    new_spends = (spends.unionByName(sets).groupBy("owner_id", "card_id")
                  .agg(F.max_by(F.struct("seq", "amount"), "seq").alias("s"))
                  .select("owner_id", "card_id", "s.seq", "s.amount"))
    new_toggles = (toggles.unionByName(
        edits.where(F.col("op") == "toggle").select("owner_id", "card_id", "payment_id", "seq"))
        .dropDuplicates(["owner_id", "seq"])
        .join(new_resets, "owner_id", "left")
        .where(F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
        .select("owner_id", "card_id", "payment_id", "seq"))
    return new_resets, new_spends, new_toggles


def touched_cards(edits: DataFrame, cards: DataFrame) -> DataFrame:
    """Known cards an edit touches: its own card, or every card of the owner for a reset."""
    known = targets.distinct_cards(cards).select("owner_id", "card_id")
    direct = edits.where(F.col("op") != "reset").select("owner_id", "card_id")
    by_reset = known.join(edits.where(F.col("op") == "reset").select("owner_id").distinct(), "owner_id")
    return direct.unionByName(by_reset).distinct().join(known, ["owner_id", "card_id"], "left_semi")


def progress_batch(cards: DataFrame, scheduled: DataFrame, out_dir: str):
    """The ``foreachBatch`` function of the card progress stream writing under ``out_dir``."""
    state_dir, outbox_dir = f"{out_dir}/state", f"{out_dir}/progress"

    def run(batch: DataFrame, batch_id: int) -> None:
        with scratch(batch.sparkSession):
            step(batch, batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        edits = store.write_batch(targets.distinct_events(batch), f"{out_dir}/landed", batch_id)
        version = store.previous_version(spark, state_dir, batch_id)
        resets, spends, toggles = fold_edits(
            edits,
            store.read_state(spark, state_dir, version, "resets", spark.createDataFrame([], RESETS)),
            store.read_state(spark, state_dir, version, "spends", spark.createDataFrame([], SPENDS)),
            store.read_state(spark, state_dir, version, "toggles", spark.createDataFrame([], TOGGLES)))
        store.publish_state(spark, state_dir, batch_id,
                            {"resets": resets, "spends": spends, "toggles": toggles})
        saved = [spark.read.parquet(f"{state_dir}/v={int(batch_id)}/{n}")
                 for n in ("resets", "spends", "toggles")]
        hit = touched_cards(edits, cards)
        st = card_state(*saved).join(hit, ["owner_id", "card_id"], "left_semi")
        progress = targets.card_progress(cards.join(hit, ["owner_id", "card_id"], "left_semi"),
                                         scheduled.join(hit, ["owner_id", "card_id"], "left_semi"), st)
        store.write_batch(progress.select(*PROGRESS_COLS), outbox_dir, batch_id)

    return run


def start_progress_stream(spark: SparkSession, events_stream: DataFrame, cards: DataFrame,
                          scheduled: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the card progress stream over ``events_stream``; returns the query."""
    writer = (events_stream.writeStream.queryName("card_progress")
              .foreachBatch(progress_batch(cards, scheduled, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted progress row per owner and card."""
    rows = spark.read.parquet(f"{out_dir}/progress")
    newest = rows.groupBy("owner_id", "card_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["owner_id", "card_id", "batch_id"], "left_semi").select(*PROGRESS_COLS)
