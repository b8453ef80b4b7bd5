"""Landed HTTP responses: classification and de-duplication.

A collector outside this library lands every fetched response as one row of
``captures``.  About 1% of rows land twice as identical copies that agree on
the capture key (watch, poll time, scope, source, seq).  Bodies can be very
long, so they never cross a shuffle: classification is a map-side projection
over every landed row, and copies are removed afterwards from the small rows
each extractor produces (``once``), keyed by the capture key and the row's
position in the body.  Identical copies yield identical rows, so this is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPTURE_KEY = ["watch_id", "poll_ts", "scope", "source", "seq"]
POLL_KEY = ["watch_id", "poll_ts", "scope"]


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per landed response, bodies dropped before the shuffle."""
    return captures.drop("body").dropDuplicates(CAPTURE_KEY)


def once(rows: DataFrame, *key: str) -> DataFrame:
    """Rows extracted from repeated landings counted once, by capture key and ``key``."""
    cols = [c for c in CAPTURE_KEY if c in rows.columns] + list(key)
    return rows.dropDuplicates(cols)


def valid_json(text: Column) -> Column:
    """Whether ``text`` is one complete JSON value with nothing after it; false for null.

    The text must be the only element of an array, and the first of two when another
    follows: text that closes the array early fails one of the two.  Repeated keys are
    valid JSON.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def json_object(text: Column) -> Column:
    """Whether ``text`` is one complete JSON object."""
    return valid_json(text) & _opens_object(text)


def _opens_object(text: Column) -> Column:
    """Whether ``text``, known to be valid JSON, is an object."""
    return text.rlike(r"\A[ \t\r\n]*\{")


def _number_equals(body: Column, field: str, n: int) -> Column:
    """True when a top-level field of valid JSON is a number equal to ``n`` (a string never is)."""
    v = F.from_json(body, f"{field} variant")[field]
    kind = F.schema_of_variant(v)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return _opens_object(body) & numeric & (F.try_variant_get(v, "$", "double") == n)


def failure_reason(source: Column, seq: Column, status: Column, body: Column) -> Column:
    """Reason a response cannot be used, or 'ok'.

    Status 401 is 'unauthorized' and any other non-200 status 'http_error'.
    JSON feeds must parse ('malformed' otherwise) and carry their success
    marker ('feed_error' otherwise): the slot feed a numeric ``code`` of 200
    (the string "200" does not count), feed A a numeric ``statusCode`` of 0,
    feed B an array at ``megaMap.movieFormList``, and the variation feed a
    JSON object.  HTML sources need only status 200.
    """
    movies = F.json_array_length(F.get_json_object(body, "$.megaMap.movieFormList"))
    json_source = (source.isin("feed_a", "feed_b", "stock_variation")
                   | ((source == "slots") & (seq > 0)))
    feed_ok = (
        F.when(source == "slots", _number_equals(body, "code", 200))
        .when(source == "feed_a", _number_equals(body, "statusCode", 0))
        .when(source == "feed_b", movies.isNotNull())
        .when(source == "stock_variation", _opens_object(body))
    )
    return (
        F.when(status == 401, "unauthorized")
        .when(status.isNull() | (status != 200), "http_error")
        .when(~json_source, "ok")
        .when(~valid_json(body), "malformed")
        .when(F.coalesce(feed_ok, F.lit(False)), "ok")
        .otherwise("feed_error")
    )


def classify_captures(captures: DataFrame) -> DataFrame:
    """Label every landed response ok or with the reason it failed (map-side, copies kept).

    Non-ok rows stay in the output with their reason (a quarantine view);
    callers keep ``ok`` rows for extraction and count copies once with
    :func:`once` on what they extract.
    """
    reason = failure_reason(F.col("source"), F.col("seq"), F.col("status"), F.col("body"))
    return captures.withColumn("reason", reason).withColumn("ok", F.col("reason") == "ok")


def classified(captures: DataFrame) -> DataFrame:
    """One labelled row per distinct response, without its body."""
    return (classify_captures(captures)
            .select("watch_id", "poll_ts", "scope", "source", "seq", "status", "ok", "reason")
            .dropDuplicates(CAPTURE_KEY))


def in_active_hours(ts: Column, first: int = 7, last: int = 21) -> Column:
    """Poll times (local wall clock) from ``first``:00 to ``last``:59."""
    return F.hour(ts).between(first, last)


def active_polls(captures: DataFrame, first: int = 7, last: int = 21) -> DataFrame:
    """Polls taken during active hours, with their count of distinct responses."""
    return (distinct_captures(captures)
            .where(in_active_hours(F.col("poll_ts"), first, last))
            .groupBy(*POLL_KEY)
            .agg(F.count(F.lit(1)).alias("n_captures")))
