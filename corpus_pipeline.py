"""Turns a table of raw documents into a training corpus, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a folder of
tables and passes the documents through ``STAGES``.  Every stage gets what its
predecessor kept and is written before the next one reads it, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadvec.llm.decontamination import remove_contamination
from threadvec.llm.languages import identify_languages, language_profiles
from threadvec.llm.mixing import mix_sources
from threadvec.llm.near_duplicates import near_duplicates
from threadvec.llm.sharding import shard_documents
from threadvec.llm.tables import documents, written


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no known language: null texts, and those that share no n-gram with any language.

    So texts without a letter go, and those in a script that no known language uses.
    The profiles are learned from the documents that name their language.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(rows, language_profiles(docs), keep=("row",))
    return found.where(F.col("score") > 0).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of copies and near copies.

    Rows without an id stay, and so do repeated rows of a document that is kept.
    """
    spare = near_duplicates(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts; other documents stay as they are."""
    return remove_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target shares.

    Repeated rows and rows without an id count as documents of their own, so
    rows are written with a number first and found again by it.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("number"),
                               F.struct(*docs.columns).alias("row")), "numbered-documents")
    mixed = mix_sources(rows.select("number", "row.doc_id", "row.source", "row.text"), keep=("number",))
    return (rows.join(mixed.where(F.col("copies") > 0).select("number", "copies"), "number")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each document's ``shard`` and its ``slot`` there; the shards have about equal bytes."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    placed = shard_documents(rows, keep=("row",))
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
                         "shard", "slot")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made of the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
