"""Cleaning and tokenizing comments.

A comment is usable when its author and its body both exist: neither is
null and neither is exactly ``[deleted]``.  The comparison is exact, so
``[removed]`` and variants such as ``[Deleted]`` stay.  Repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.functions.text import remove_words, tokenize
from threadvec.session import scratch_path

DELETED = "[deleted]"


def author_exists(author: str = "author") -> Column:
    return F.col(author).isNotNull() & (F.col(author) != DELETED)


def body_exists(body: str = "body") -> Column:
    return F.col(body).isNotNull() & (F.col(body) != DELETED)


def clean_comments(comments: DataFrame) -> DataFrame:
    """Rows whose author and body still exist; filters push down to the scan."""
    return comments.where(author_exists() & body_exists())


def with_tokens(comments: DataFrame, body: str = "body", out: str = "tokens") -> DataFrame:
    """Adds the token array; a null body gives an empty array."""
    return comments.withColumn(
        out, F.coalesce(tokenize(body), F.array().cast("array<string>")))


def with_filtered_tokens(comments: DataFrame, stop_words: list[str] | DataFrame, body: str = "body",
                         out: str = "filtered") -> DataFrame:
    """Adds ``filtered``, the tokens without stop words, and ``n_removed``.

    Stop words are a list, or a table ``(word)`` if they are too many for one.
    """
    tokens = F.coalesce(tokenize(body), F.array().cast("array<string>"))
    with_t = comments.withColumn("_tokens", tokens)
    kept = (_without_words(with_t, stop_words, out) if isinstance(stop_words, DataFrame)
            else with_t.withColumn(out, remove_words("_tokens", stop_words)))
    return (kept.withColumn("n_removed", (F.size("_tokens") - F.size(out)).cast("int"))
            .drop("_tokens"))


def _without_words(rows: DataFrame, words: DataFrame, out: str) -> DataFrame:
    """Adds ``out``, the ``_tokens`` that are not in the table ``words``, in order and with repeats.

    Rows are numbered and written first, so that their tokens find back to them.
    """
    path = scratch_path(rows.sparkSession, "numbered_rows")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    kept = (rows.select("_row", F.posexplode("_tokens").alias("_at", "word")).join(words.select("word"), "word", "left_anti")
            .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_kept")))
    return (rows.join(kept, "_row", "left")
            .withColumn(out, F.coalesce("_kept.word", F.array().cast("array<string>"))).drop("_row", "_kept"))
