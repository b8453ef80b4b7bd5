"""Versioned state tables and the alert outbox.

Parquet has no transactions, so state is never overwritten in place: each
write goes to a new ``v=<n>`` directory and readers take the newest version
that carries a ``_SUCCESS`` marker.  The outbox is partitioned by batch id and
written with dynamic partition overwrite, so retrying a batch replaces only
its own partition and a rerun adds no alert.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapwatch import schemas


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest complete version at ``path``, of those below ``before`` where that is given."""
    v = [x for x in _versions(spark, path) if before is None or x < before]
    return v[-1] if v else None


def write_state(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as a new complete version of the table at ``path``; returns the version."""
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, path)
        version = 0 if last is None else last + 1
    df.write.mode("errorifexists").parquet(f"{path}/v={version}")
    return version


def write_version(spark: SparkSession, path: str, tables: dict, version: int | None = None) -> int:
    """Publish several tables as one version: ``<path>/v=<n>/<name>``, then one ``_SUCCESS``.

    Readers see either all of the tables of a version or none of them, so
    parameters and offsets, say, never get out of step after a crash.
    """
    if version is None:
        last = latest_version(spark, path)
        version = 0 if last is None else last + 1
    base = f"{path}/v={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{base}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, False).close()
    return version


def read_version(spark: SparkSession, path: str, name: str, schema, version: int | None = None) -> DataFrame:
    """Table ``name`` of the newest complete version written by :func:`write_version`."""
    if version is None:
        version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={version}/{name}")


def read_state(spark: SparkSession, path: str, schema=schemas.STATE, version: int | None = None) -> DataFrame:
    """Newest complete version of a state table (or ``version``); missing state is empty."""
    if version is None:
        version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={version}")


def read_state_files(spark: SparkSession, folder: str, files: DataFrame, layout: str = "lines") -> DataFrame:
    """Baselines kept as one text file per watch, as (watch_id, scope, item).

    ``files`` maps ``file_name`` (the base name under ``folder``) to
    ``watch_id`` and ``scope``.  Each line is stripped of white space at both
    ends; with ``layout="lines"`` every line is one item (a blank line is an
    empty item), with ``layout="tokens"`` each stripped line is split on single
    spaces.  A watch whose file is missing has no rows.
    """
    from pyspark.sql import functions as F
    from snapwatch.functions import py_strip

    if layout not in ("lines", "tokens"):
        raise ValueError(f"unknown layout {layout!r}")
    text = spark.read.text(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")
    line = py_strip(F.col("value"))
    item = line if layout == "lines" else F.explode(F.split(line, " ", -1))
    rows = text.select("file_name", item.alias("item"))
    return rows.join(files.select("file_name", "watch_id", "scope"), "file_name").select(
        "watch_id", "scope", "item")


def write_outbox(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Land ``alerts`` as the outbox partition of ``batch_id``, replacing only that partition."""
    from pyspark.sql import functions as F
    (alerts.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_outbox(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The outbox, or one batch of it."""
    df = spark.read.parquet(path)
    return df if batch_id is None else df.where(df["batch_id"] == int(batch_id))


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder under the session's shared checkpoint folder.

    The cluster names the shared folder in ``spark.checkpoint.dir``.  Where it is
    unset, a local session gets a temporary folder; a session on several machines
    is refused, since its executors could not see one another's files.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapwatch-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _remove(spark: SparkSession, paths: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)


@atexit.register
def _remove_staged() -> None:
    """Remove the folders that batch jobs of this process staged, while its session still runs."""
    spark = SparkSession.getActiveSession() if _staged else None
    if spark is not None:
        with contextlib.suppress(Exception):
            _remove(spark, _staged)


_staged: list[str] = []
_scratch = threading.local()


@contextlib.contextmanager
def scratch(spark: SparkSession):
    """Remove, on leaving, every folder :func:`stage` made inside the block (in this thread).

    A streaming micro-batch stages its intermediate frames and has written
    all of its output by the end of the batch, so its staged folders go with
    it instead of piling up under the checkpoint folder.
    """
    made: list[str] = []
    outer = getattr(_scratch, "paths", None)
    _scratch.paths = made
    try:
        yield
    finally:
        _scratch.paths = outer
        _remove(spark, made)


def passing_dir(spark: SparkSession, name: str) -> str:
    """A :func:`work_dir` that goes when the surrounding :func:`scratch` block or the process ends."""
    path = work_dir(spark, name)
    made = getattr(_scratch, "paths", None)
    (_staged if made is None else made).append(path)
    return path


def settle(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns and read it back, without the folders that it staged on the way.

    For steps whose result is much smaller than what they put aside to get there.
    """
    path = passing_dir(spark, name)
    with scratch(spark):
        df = make()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back.

    Used where one derived frame feeds several branches of a plan (the poll
    history feeds windows, anti joins and the sticky walk): the work, HTML
    parsing included, runs once, and the lineage is cut so a lost executor
    re-reads the written files instead of recomputing from the raw captures.  The
    folder goes when the surrounding :func:`scratch` block or the process ends.
    """
    path = passing_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

