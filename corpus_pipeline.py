"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the stored tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwatch.llm import language, leaks, packing, similar_documents, similar_lines
from snapwatch.sources.state import settle


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the model knows; those it can't place go.

    Where no document has a language label, there is nothing to judge by and all stay.
    """
    model = language.train(spark.read.parquet(f"{root}/documents.parquet"))
    if not model:
        return docs

    def judge() -> DataFrame:
        found = language.identify(docs, model, "doc_id", declared="lang", host="source")
        return found.groupBy("doc_id").agg(F.max("accepted").alias("any")).where("not any")

    rejected = settle(spark, "rejected_languages", judge)
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one.

    One that keeps less than a fifth of its words goes: it nearly repeats earlier text,
    and the next stage would no longer know its scraps for a copy.
    """
    repeated = settle(spark, "lines_to_drop", lambda: similar_lines.repeated_lines(docs))
    return similar_lines.drop_lines(docs, repeated, least=0.2).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-equal ones, that with the smallest id."""
    copies = settle(spark, "similar_copies", lambda: similar_documents.link_documents(docs).where("component_id != doc_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Items under five words, such as a bare "yes", are everyday phrases: a document goes
    for one only if it says nothing else.
    """
    found = leaks.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"), inside=5)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, each from one document."""
    return packing.pack_by_powers(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("similar documents", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, apply in STAGES:
        docs = settle(spark, name.replace(" ", "_"), lambda kept=docs, apply=apply: apply(spark, kept, root))
    return docs
