"""Chat command replay: unread messages to parameter writes, replies and offsets.

Messages are ``verb/field/...`` texts.  Verbs are case-sensitive and need an
exact part count; anything else writes nothing:

=====================  =====================================================
``help/<any>``         no write; a usage reply
``updememdt/<dates>``  ememdt (slot dates, comma separated yyyyMMdd)
``updemejoindt/<d>``   emejoindt (board watch end date)
``upd/<key>/<value>``  an existing key (ignoring case), else a rejection
``upda/<title>/<d>``   megat = title; megatdt, mxdt, cgvmxdt = d
``updmega/<title>/<d>`` the same without cgvmxdt
``list/<any>``         no write; the six values as they stand
=====================  =====================================================

Every step is a projection, a partial aggregation keyed by owner and key, or
a join against those small aggregates; the only window (``list`` answers) is
partitioned by owner and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The six parameter keys, in summary order.
PARAM_KEYS = ["megat", "megatdt", "mxdt", "cgvmxdt", "ememdt", "emejoindt"]
# Separator between 'key:value' pairs of a summary or list reply.
SUMMARY_SEP = "\n\r"
# Usage reply for 'help/<any>'.
HELP_TEXT = "\n".join([
    "upd/<key>/<value> : set one parameter",
    "upda/<title>/<yyyyMMdd> : set the title and all screen dates",
    "updmega/<title>/<yyyyMMdd> : set the title and feed B dates",
    "updememdt/<yyyyMMdd,...> : set the slot dates",
    "updemejoindt/<yyyyMMdd> : set the board end date",
    "list/ : show the parameters",
])
REJECT_PREFIX = "no key found : "


def distinct_commands(commands: DataFrame) -> DataFrame:
    """Messages landed twice agree on ``update_id``; keep one of each."""
    return commands.dropDuplicates(["update_id"])


def unread_messages(commands: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages above the owner's saved offset, once each, those without text included."""
    o = offsets.select("owner_id", "last_id")
    return (distinct_commands(commands).join(o, "owner_id", "left")
            .where(F.col("last_id").isNull() | (F.col("update_id") > F.col("last_id"))).drop("last_id"))


def with_parts(messages: DataFrame) -> DataFrame:
    """Text messages split on '/'."""
    return messages.where(F.col("text").isNotNull()).select("owner_id", "update_id", "text", F.split("text", "/", -1).alias("parts"))


def unread_commands(commands: DataFrame, offsets: DataFrame) -> DataFrame:
    """Text messages above the owner's saved offset, once each, split on '/'."""
    return with_parts(unread_messages(commands, offsets))


def _writes(*pairs) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("key") if isinstance(k, str) else k.alias("key"),
                              v.alias("value")) for k, v in pairs])


def command_assignments(unread: DataFrame) -> DataFrame:
    """Key and value writes of each unread message; ``ord`` is the write's order in it."""
    verb = F.get("parts", 0)
    n = F.size("parts")
    p1, p2 = F.get("parts", 1), F.get("parts", 2)
    writes = (
        F.when((verb == "updememdt") & (n == 2), _writes(("ememdt", p1)))
        .when((verb == "updemejoindt") & (n == 2), _writes(("emejoindt", p1)))
        .when((verb == "upd") & (n == 3), _writes((F.lower(p1), p2)))
        .when((verb == "upda") & (n == 3),
              _writes(("megat", p1), ("megatdt", p2), ("mxdt", p2), ("cgvmxdt", p2)))
        .when((verb == "updmega") & (n == 3),
              _writes(("megat", p1), ("megatdt", p2), ("mxdt", p2)))
    )
    return (unread.select("owner_id", "update_id", verb.alias("verb"), p1.alias("typed_key"),
                          F.posexplode(writes).alias("ord", "w"))
            .select("owner_id", "update_id", F.col("ord").cast("int").alias("ord"),
                    F.col("w.key").alias("key"), F.col("w.value").alias("value"), "verb",
                    "typed_key"))


def saved_params(params: DataFrame) -> DataFrame:
    """Saved parameters once per owner and (lower-case) key."""
    return (params.select("owner_id", F.lower("key").alias("key"), "value")
            .dropDuplicates(["owner_id", "key"]))


def judge_writes(assignments: DataFrame, params: DataFrame) -> DataFrame:
    """Mark each write accepted or rejected.

    Only ``upd`` can be rejected: its key must already exist for the owner,
    saved or written by an earlier accepted write.  Accepted ``upd`` writes
    only touch existing keys, so the keys existing before a message are the
    saved ones plus those first written by the fixed-key verbs before it.
    """
    saved_keys = saved_params(params).select("owner_id", "key", F.lit(True).alias("saved"))
    introduced = (assignments.where(F.col("verb") != "upd")
                  .groupBy("owner_id", "key").agg(F.min("update_id").alias("first_id")))
    a = (assignments.join(saved_keys, ["owner_id", "key"], "left")
         .join(introduced, ["owner_id", "key"], "left"))
    accepted = ((F.col("verb") != "upd") | F.coalesce(F.col("saved"), F.lit(False))
                | F.coalesce(F.col("first_id") < F.col("update_id"), F.lit(False)))
    return a.withColumn("accepted", accepted).drop("saved", "first_id")


def rejected_keys(judged: DataFrame) -> DataFrame:
    """Rejected ``upd`` writes with the reply naming the key as typed."""
    return (judged.where(~F.col("accepted"))
            .select("owner_id", "update_id", F.col("typed_key").alias("key"),
                    F.concat(F.lit(REJECT_PREFIX), F.col("typed_key")).alias("reply")))


def current_params(judged: DataFrame, params: DataFrame) -> DataFrame:
    """Last accepted write per owner and key wins over the saved value."""
    saved = saved_params(params).select(
        "owner_id", "key", "value", F.lit(-1).cast("bigint").alias("update_id"),
        F.lit(-1).alias("ord"))
    writes = judged.where("accepted").select("owner_id", "key", "value", "update_id", "ord")
    return (saved.unionByName(writes).groupBy("owner_id", "key")
            .agg(F.max_by("value", F.struct("update_id", "ord")).alias("value")))


def replay_params(judged: DataFrame, params: DataFrame) -> DataFrame:
    """Resulting parameters with ``changed``: value differs from the saved one, or the key is new."""
    cur = current_params(judged, params)
    saved = saved_params(params).withColumnRenamed("value", "saved_value")
    return (cur.join(saved, ["owner_id", "key"], "left")
            .select("owner_id", "key", "value",
                    (~F.col("value").eqNullSafe(F.col("saved_value"))
                     | F.col("saved_value").isNull()).alias("changed")))


def next_offsets(commands: DataFrame, offsets: DataFrame) -> DataFrame:
    """Newest message id per owner, empty and ignored messages included, never below the saved one."""
    newest = distinct_commands(commands).groupBy("owner_id").agg(F.max("update_id").alias("newest"))
    return (offsets.select("owner_id", "last_id").join(newest, "owner_id", "full")
            .select("owner_id", F.greatest("last_id", "newest").alias("last_id")))


def _pairs_text(values: dict) -> Column:
    return F.concat_ws(SUMMARY_SEP, *[F.concat(F.lit(k + ":"), F.coalesce(values[k], F.lit("")))
                                      for k in PARAM_KEYS])


def change_summaries(judged: DataFrame, params: DataFrame) -> DataFrame:
    """One six-key summary per owner with an accepted write (even if nothing changed)."""
    owners = judged.where("accepted").select("owner_id").distinct()
    wide = (current_params(judged, params).join(owners, "owner_id", "left_semi")
            .groupBy("owner_id").pivot("key", PARAM_KEYS).agg(F.first("value")))
    wide = owners.join(wide, "owner_id", "left")
    return wide.select("owner_id", _pairs_text({k: F.col(k) for k in PARAM_KEYS}).alias("summary"))



# Message ids per block.  Per-owner windows sort one block of an owner's ids
# at a time and carry a small per-block summary across blocks, so an owner
# with a very long log is spread over many tasks instead of one.
ID_BLOCK = 1 << 16


def _block() -> Column:
    return F.floor(F.col("update_id") / F.lit(ID_BLOCK)).cast("bigint")


def _number_by_owner(df: DataFrame, order: list) -> DataFrame:
    """Add ``n``: 0-based position of each row among its owner's rows, by ``order`` (update id first)."""
    b = df.withColumn("blk", _block())
    inside = b.withColumn("i", F.row_number().over(Window.partitionBy("owner_id", "blk").orderBy(*order)) - 1)
    sizes = b.groupBy("owner_id", "blk").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("owner_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("owner_id", "blk", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return (inside.join(starts, ["owner_id", "blk"])
            .withColumn("n", F.col("start") + F.col("i")).drop("blk", "i", "start"))


def _last_before(rows: DataFrame) -> DataFrame:
    """Add ``as_of``: the last non-null ``value`` of an earlier row of the same owner and key.

    Rows are ordered by (update_id, ord).  Within an id block a window finds
    it; otherwise it is the last value written in the nearest earlier block.
    """
    b = rows.withColumn("blk", _block())
    inside = Window.partitionBy("owner_id", "key", "blk").orderBy("update_id", "ord") \
        .rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("in_blk", F.last("value", ignorenulls=True).over(inside))
    write_key = F.when(F.col("value").isNotNull(), F.struct("update_id", "ord"))
    blocks = b.groupBy("owner_id", "key", "blk").agg(F.max_by("value", write_key).alias("blk_last"))
    earlier = Window.partitionBy("owner_id", "key").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("owner_id", "key", "blk",
                            F.last("blk_last", ignorenulls=True).over(earlier).alias("from_earlier"))
    return (b.join(carried, ["owner_id", "key", "blk"], "left")
            .withColumn("as_of", F.coalesce("in_blk", "from_earlier"))
            .drop("blk", "in_blk", "from_earlier"))


def values_at(asks: DataFrame, judged: DataFrame, params: DataFrame) -> DataFrame:
    """The six values as they stood after message ``update_id`` of each (owner_id, update_id).

    Writes and questions are laid out per owner and key in update-id order;
    a question takes the last accepted write before it (``last`` ignoring
    nulls over the preceding rows), else the saved value, else ''.
    """
    keys = F.explode(F.array(*[F.lit(k) for k in PARAM_KEYS])).alias("key")
    questions = asks.select("owner_id", "update_id", keys, F.lit(None).cast("string").alias("value"),
                            F.lit(1 << 20).alias("ord"), F.lit(True).alias("ask"))
    writes = judged.where("accepted").where(F.col("key").isin(*PARAM_KEYS)).select(
        "owner_id", "update_id", "key", "value", "ord", F.lit(False).alias("ask"))
    seen = _last_before(writes.unionByName(questions)).where("ask")
    saved = saved_params(params).withColumnRenamed("value", "saved_value")
    vals = (seen.join(saved, ["owner_id", "key"], "left")
            .select("owner_id", "update_id", "key", F.coalesce("as_of", "saved_value").alias("v")))
    wide = vals.groupBy("owner_id", "update_id").pivot("key", PARAM_KEYS).agg(F.first("v"))
    return wide.select("owner_id", "update_id",
                       _pairs_text({k: F.col(k) for k in PARAM_KEYS}).alias("reply"))


def list_replies(unread: DataFrame, judged: DataFrame, params: DataFrame) -> DataFrame:
    """Answer each ``list/<any>`` with the six values as they stood just before it."""
    asks = unread.where((F.get("parts", 0) == "list") & (F.size("parts") == 2)).select("owner_id", "update_id")
    return values_at(asks, judged, params)


def help_replies(unread: DataFrame) -> DataFrame:
    return (unread.where((F.get("parts", 0) == "help") & (F.size("parts") == 2))
            .select("owner_id", "update_id", F.lit("help").alias("kind"),
                    F.lit(HELP_TEXT).alias("reply")))


def answers(unread: DataFrame, judged: DataFrame, params: DataFrame) -> DataFrame:
    """Replies to single messages: usage, rejected keys and lists of values."""
    rejects = rejected_keys(judged).select("owner_id", "update_id", F.lit("reject").alias("kind"), "reply")
    lists = list_replies(unread, judged, params).select(
        "owner_id", "update_id", F.lit("list").alias("kind"), "reply")
    return help_replies(unread).unionByName(rejects).unionByName(lists)


def numbered_replies(replies: DataFrame) -> DataFrame:
    """Replies in delivery order per owner: by message, a summary after the message's own reply."""
    numbered = _number_by_owner(replies, [F.col("update_id"), (F.col("kind") == "summary").cast("int")])
    return numbered.select("owner_id", F.col("n").cast("int").alias("ord"), "update_id", "kind", "reply")


def command_replies(unread: DataFrame, judged: DataFrame, params: DataFrame) -> DataFrame:
    """Every reply of a batch in delivery order per owner; the summary comes last."""
    top = unread.groupBy("owner_id").agg(F.max("update_id").alias("update_id"))
    summaries = (change_summaries(judged, params).join(top, "owner_id")
                 .select("owner_id", "update_id", F.lit("summary").alias("kind"),
                         F.col("summary").alias("reply")))
    return numbered_replies(answers(unread, judged, params).unionByName(summaries))


def watch_dates(params: DataFrame, as_of) -> DataFrame:
    """Dates of each owner's slot-date list later than ``as_of``; an empty first element disables it."""
    p = saved_params(params).where(F.col("key") == "ememdt")
    parts = p.select("owner_id", F.posexplode(F.split("value", ",", -1)).alias("pos", "d"),
                     F.get(F.split("value", ",", -1), 0).alias("first"))
    dated = parts.where(F.col("first") != "").select(
        "owner_id", F.col("pos").cast("int").alias("pos"),
        F.try_to_date("d", "yyyyMMdd").alias("watch_date"))
    return dated.where(F.col("watch_date") > F.lit(as_of).cast("date"))


# The parameter that dates each kind of watch.
DATE_KEYS = {"board": "emejoindt", "slots": "ememdt", "screens_a": "cgvmxdt", "screens_b": "mxdt", "title": "megatdt"}


def written_date(text: Column) -> Column:
    """A real date written as exactly eight digits yyyyMMdd, else null."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def retarget_watches(watches: DataFrame, params: DataFrame, as_of) -> DataFrame:
    """What each watch looks for next: one row (watch_id, owner_id, kind, watch_date, phrase) per date after ``as_of``.

    Slots follow a list of dates, which an empty first element switches off; the other
    kinds follow one date each.  Title watches also need their owner's phrase.  A watch
    whose parameter is missing, unreadable or not after ``as_of`` gives no row, and no
    other watch suffers from it.  Stock watches follow no parameter and have no date.
    """
    kinds = F.create_map(*[F.lit(x) for kind, key in DATE_KEYS.items() for x in (key, kind)])
    values = saved_params(params)
    listed = F.when(F.col("key") != "ememdt", F.array("value")).when(~F.col("value").startswith(","), F.split("value", ",", -1))
    dates = (values.where(F.col("key").isin(*DATE_KEYS.values()))
             .select("owner_id", F.element_at(kinds, F.col("key")).alias("kind"), F.explode(F.array_distinct(listed)).alias("value"))
             .select("owner_id", "kind", written_date(F.col("value")).alias("watch_date")).where(F.col("watch_date") > F.lit(as_of).cast("date")))
    phrases = values.where("key = 'megat'").select("owner_id", F.lit("title").alias("kind"), F.col("value").alias("phrase"))
    dated = (watches.where("kind != 'stock'").select("watch_id", "owner_id", "kind").join(dates, ["owner_id", "kind"])
             .join(phrases, ["owner_id", "kind"], "left").where("kind != 'title' or phrase is not null"))
    stock = watches.where("kind = 'stock'").select("watch_id", "owner_id", "kind", F.lit(None).cast("date").alias("watch_date"), F.lit(None).cast("string").alias("phrase"))
    return dated.select(*stock.columns).unionByName(stock)


def owner_activity(commands: DataFrame, offsets: DataFrame, params: DataFrame) -> DataFrame:
    """Per owner and local day: (owner_id, day, messages, writes_accepted, writes_rejected, replies) over all unread messages.

    A reply counts on the day of the message it answers, an owner's summary on the day
    of the newest unread message.
    """
    messages = unread_messages(commands, offsets)
    unread = with_parts(messages)
    judged = judge_writes(command_assignments(unread), params)
    count = lambda df, what: df.select("owner_id", "update_id", *[F.lit(int(c == what)).alias(c) for c in ("messages", "writes_accepted", "writes_rejected", "replies")])
    newest = messages.groupBy("owner_id").agg(F.max("update_id").alias("update_id"))
    summaries = newest.join(judged.where("accepted").select("owner_id").distinct(), "owner_id", "left_semi")
    events = (count(messages, "messages").unionByName(count(judged.where("accepted"), "writes_accepted"))
              .unionByName(count(judged.where("not accepted"), "writes_rejected"))
              .unionByName(count(answers(unread, judged, params), "replies")).unionByName(count(summaries, "replies")))
    per_message = events.groupBy("owner_id", "update_id").agg(*[F.sum(c).alias(c) for c in events.columns[2:]])
    return (per_message.join(messages.select("owner_id", "update_id", F.to_date("sent_ts").alias("day")), ["owner_id", "update_id"])
            .groupBy("owner_id", "day").agg(*[F.sum(c).alias(c) for c in events.columns[2:]]))
