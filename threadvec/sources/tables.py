"""Scans of the comment tables.

Tables are Parquet (or ORC) folders named after the table.  Readers select
only the columns a job needs so the scan prunes everything else; filters
written after the read reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMENT_COLUMNS = [
    "id", "author", "subreddit", "body", "created_utc", "score", "parent_id",
    "link_id", "edited", "gilded", "controversiality", "distinguished",
    "stickied", "author_flair_text", "source_file", "retrieved_on",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def comment_log(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "comment_log", columns)


def comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_dump")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def store_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_puts")
