"""Activity counts: comments per community and per (author, community).

Activity counts every row, deleted authors and bodies and repeated rows
included; only rows without a community are left out.  All counts are
partial-plus-final aggregates, so a community holding a large share of all
rows is pre-counted on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadvec.operators.cleaning import author_exists

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def community_counts(comments: DataFrame, community: str = "subreddit") -> DataFrame:
    """``(community, n_comments)`` over all rows with a community."""
    return (comments.where(F.col(community).isNotNull())
            .groupBy(F.col(community).alias("community"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """1-based position of each row in a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted within partitions; a row's rank is
    its index in its partition plus the number of rows in all earlier
    partitions.  Only one row per partition goes through the small offsets
    table, so no task ever holds more than its own range.  ``order`` must be
    total (end with a unique key) so recomputation gives the same ranks.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    numbered = (numbered.withColumn("_part", F.shiftright("_mid", LOCAL_BITS))
                .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
            .drop("_mid", "_part", "_idx", "_offset"))


def community_activity(comments: DataFrame) -> DataFrame:
    """``(community, n_comments, rank)`` ranked by count descending, then name."""
    counts = community_counts(comments)
    return global_row_number(counts, [F.col("n_comments").desc(), F.col("community").asc()])


def author_community_counts(comments: DataFrame) -> DataFrame:
    """``(author, community, n_comments)`` for existing authors and non-null communities."""
    return (comments.where(author_exists() & F.col("subreddit").isNotNull())
            .groupBy("author", F.col("subreddit").alias("community"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def inactive_communities(counts: DataFrame, max_count: int) -> DataFrame:
    """Communities at or below ``max_count`` comments (the bound is inclusive)."""
    return counts.where(F.col("n_comments") <= max_count)


def active_communities(counts: DataFrame, max_count: int | None) -> DataFrame:
    """Communities above ``max_count``; ``None`` keeps every community."""
    if max_count is None:
        return counts
    return counts.where(F.col("n_comments") > max_count)


def inactive_count(counts: DataFrame, max_count: int) -> DataFrame:
    """One row ``(n_inactive, n_active)``."""
    inactive = F.col("n_comments") <= max_count
    return counts.agg(F.count(F.when(inactive, 1)).alias("n_inactive"),
                      F.count(F.when(~inactive, 1)).alias("n_active"))


def top_pairs(pair_counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` busiest pairs, ``trial_id`` 1..n by count, then author, then community.

    ``orderBy`` followed by ``limit`` plans as a top-n per partition and a
    merge of at most ``n`` rows per partition, never a full sort.
    """
    order = [F.col("n_comments").desc(), F.col("author").asc(), F.col("community").asc()]
    top = pair_counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("trial_id"),
                      "author", "community", "n_comments")
