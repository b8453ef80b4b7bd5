"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snapwatch import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema; no schema inference."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open a stored table as a file stream, in file (landing) order."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(root, name))


class Lake:
    """Lazy accessor for the tables of one data root.

    ``Lake(spark, root).captures`` returns the scan of ``captures``; each scan is
    created once per ``Lake`` so one job plan reuses the same relation.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
