"""Running parameters per owner as chat messages arrive.

The stream reads ``commands`` and applies, per owner, every text message
above the owner's saved offset (the ``offsets`` table as it stood before the
stream started), in ``update_id`` order.  State after each micro-batch is one
published version holding the parameters, the offsets and the newest applied
message id per owner, so parameters and offsets never get out of step.

An owner whose messages in the batch are all newer than what was applied
continues from the saved parameters; an owner with a message at or below
that (arriving out of order, or a repeated copy) is replayed from all of its
landed messages, so the final parameters always equal a replay of the whole
log.  Replies go to the outbox partition of the batch as messages are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwatch import schemas
from snapwatch.operators import commands as cmd
from snapwatch.sources.state import scratch, stage
from snapwatch.streaming import store

APPLIED_SCHEMA = "owner_id bigint, last_applied bigint"
REPLY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.LongType()), T.StructField("ord", T.IntegerType()),
    T.StructField("update_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("reply", T.StringType()),
])


def params_batch(offsets: DataFrame, params: DataFrame, out_dir: str):
    """The ``foreachBatch`` function of the parameter stream writing under ``out_dir``."""
    landed_dir, outbox_dir, state_dir = f"{out_dir}/landed", f"{out_dir}/replies", f"{out_dir}/state"
    initial_params = cmd.saved_params(params)

    def run(batch: DataFrame, batch_id: int) -> None:
        with scratch(batch.sparkSession):
            step(batch, batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        now = store.write_batch(cmd.distinct_commands(batch), landed_dir, batch_id, key="owner_id")
        version = store.previous_version(spark, state_dir, batch_id)
        cur = store.read_state(spark, state_dir, version, "params", initial_params)
        offs = store.read_state(spark, state_dir, version, "offsets", offsets.select("owner_id", "last_id"))
        applied = store.read_state(spark, state_dir, version, "applied",
                                   spark.createDataFrame([], APPLIED_SCHEMA))

        unread = cmd.unread_commands(now, offsets)
        touched = (unread.groupBy("owner_id").agg(F.min("update_id").alias("first_id"),
                                                  F.max("update_id").alias("max_id"))
                   .join(applied, "owner_id", "left"))
        late_cond = F.coalesce(F.col("first_id") <= F.col("last_applied"), F.lit(False))
        touched = stage(touched.withColumn("late", late_cond), "touched_owners")
        in_order = touched.where(~F.col("late")).select("owner_id")
        late = touched.where("late").select("owner_id")

        # In order: the batch's messages over the current parameters.
        fresh = unread.join(in_order, "owner_id", "left_semi")
        base = cur.join(in_order, "owner_id", "left_semi")
        judged = stage(cmd.judge_writes(cmd.command_assignments(fresh), base), "judged_writes")
        fresh_params = cmd.current_params(judged, base)
        fresh_replies = cmd.command_replies(fresh, judged, base)

        replies = fresh_replies
        changed = fresh_params
        late_buckets = store.buckets_of(late, "owner_id")
        if late_buckets:
            # Out of order: replay the owner's whole landed log from the saved
            # parameters, reading only the buckets that hold late owners.
            log = (store.read_batches(spark, landed_dir, schemas.COMMANDS, upto=batch_id, buckets=late_buckets)
                   .drop("batch_id").join(late, "owner_id", "left_semi"))
            all_unread = cmd.unread_commands(log, offsets)
            saved = params.join(late, "owner_id", "left_semi")
            all_judged = stage(cmd.judge_writes(cmd.command_assignments(all_unread), saved), "judged_log")
            changed = changed.unionByName(cmd.current_params(all_judged, saved))
            replies = replies.unionByName(
                cmd.command_replies(all_unread, all_judged, saved)
                .join(now.select("owner_id", "update_id"), ["owner_id", "update_id"], "left_semi"))
        if late_buckets and batch_id:
            # A late copy of a message was answered when the message first came.
            given = store.read_batches(spark, outbox_dir, REPLY_SCHEMA, upto=batch_id - 1).select("owner_id", "update_id", "kind").distinct()
            replies = replies.join(given, ["owner_id", "update_id", "kind"], "left_anti")
        store.write_batch(replies, outbox_dir, batch_id)

        owners = touched.select("owner_id")
        new_params = cur.join(owners, "owner_id", "left_anti").unionByName(changed)
        newest = now.groupBy("owner_id").agg(F.max("update_id").alias("newest"))
        new_offsets = (offs.join(newest, "owner_id", "full")
                       .select("owner_id", F.greatest("last_id", "newest").alias("last_id")))
        new_applied = (applied.join(touched.select("owner_id", "max_id"), "owner_id", "full")
                       .select("owner_id", F.greatest("last_applied", "max_id").alias("last_applied")))
        store.publish_state(spark, state_dir, batch_id,
                            {"params": new_params, "offsets": new_offsets, "applied": new_applied})

    return run


def start_params_stream(spark: SparkSession, commands_stream: DataFrame, offsets: DataFrame,
                        params: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the parameter stream over ``commands_stream``; returns the query."""
    writer = (commands_stream.writeStream.queryName("params")
              .foreachBatch(params_batch(offsets, params, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    versions = store.state_versions(spark, f"{out_dir}/state")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/state/v={versions[-1]}/{name}")


def published_params(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parameters of the newest published version: (owner_id, key, value)."""
    return _latest(spark, out_dir, "params", schemas.PARAMS)


def published_offsets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Offsets published together with :func:`published_params`."""
    return _latest(spark, out_dir, "offsets", schemas.OFFSETS)


def emitted_replies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every reply the stream has emitted, with the batch that emitted it."""
    return store.read_batches(spark, f"{out_dir}/replies", REPLY_SCHEMA)
