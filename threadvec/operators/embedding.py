"""Comment vectors and profile sums.

A comment's vector is the sum of the word vectors of its tokens (after
stop-word removal) divided by the number of those tokens, unknown tokens
included in the divisor; with no tokens it is the zero vector.

Profiles are plain sums of comment vectors.  Because the comment vector is
linear in its tokens, each token occurrence can carry the weight
``1 / n_tokens`` of its comment: exploding tokens, joining the word table
and summing ``weight * vector`` per (author, community) gives exact pair
sums in one partial-aggregated shuffle, with no per-comment identity.
Community and author profiles are then small roll-ups of the pair sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.functions.vectors import DIM, assemble, component_columns, zeros

# Word tables up to this many rows are broadcast (25 doubles a row, about
# 200 MB at the limit); larger ones are joined by a shuffle, where adaptive
# execution splits partitions skewed by very frequent words.
MAX_BROADCAST_WORDS = 1_000_000


def word_table(word_vectors: DataFrame, dim: int = DIM, word: str = "word",
               vector: str = "vector") -> DataFrame:
    """``(word, w0 .. w{dim-1}, nonzero)`` with the vector widened to double."""
    comps = [F.col(vector)[i].cast("double").alias(f"w{i}") for i in range(dim)]
    nonzero = F.exists(F.col(vector), lambda x: x != 0).alias("nonzero")
    return word_vectors.select(F.col(word).alias("word"), *comps, nonzero)


def sized_for_broadcast(words: DataFrame, limit: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """The word table, hinted for broadcast only when its row count is within ``limit``."""
    n = words.count()
    return F.broadcast(words) if n <= limit else words


def _weighted_sums(dim: int) -> list:
    weight = F.try_divide(F.col("_sign").cast("double"), F.col("n_tokens"))
    return [F.coalesce(F.sum(F.col(f"w{i}") * weight), F.lit(0.0)).alias(f"v{i}")
            for i in range(dim)]


def token_rows(rows: DataFrame, keys: list[str], filtered: str = "filtered",
               sign: str | None = None) -> DataFrame:
    """One row per token occurrence, plus one row with a null token for an empty comment.

    ``pos`` is the token position; position 0 or a null position marks the
    one row that stands for the comment itself, so comments can be counted
    after the explode without an identifier.
    """
    weight = F.col(sign) if sign else F.lit(1)
    return rows.select(*keys, F.size(filtered).alias("n_tokens"), weight.alias("_sign"),
                       F.posexplode_outer(filtered).alias("pos", "word"))


def pair_sums(rows: DataFrame, words: DataFrame, keys: list[str] | None = None,
              dim: int = DIM, filtered: str = "filtered", sign: str | None = None) -> DataFrame:
    """Per key combination: ``n_comments``, ``n_nonzero`` and the sum ``v0..`` of comment vectors.

    ``n_nonzero`` counts token occurrences whose word vector is non-zero; a
    key whose count is 0 has no comment with a non-zero vector.  With a
    ``sign`` column of +1/-1 the sums are signed, which gives the change to
    apply when comments are replaced or removed.
    """
    keys = keys or ["author", "subreddit"]
    exploded = token_rows(rows, keys, filtered, sign)
    joined = exploded.join(words, "word", "left")
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(first_row, F.col("_sign"))), F.lit(0)).cast("long")
        .alias("n_comments"),
        F.coalesce(F.sum(F.when(F.col("nonzero"), F.col("_sign"))), F.lit(0)).cast("long")
        .alias("n_nonzero"),
        *_weighted_sums(dim),
    )


def roll_up(pairs: DataFrame, key: str, dim: int = DIM, out_key: str | None = None) -> DataFrame:
    """Sums pair rows per ``key`` into ``(key, vector, n_comments, n_nonzero)``."""
    sums = [F.sum(c).alias(c) for c in component_columns("v", dim)]
    rolled = pairs.groupBy(key).agg(F.sum("n_comments").alias("n_comments"),
                                    F.sum("n_nonzero").alias("n_nonzero"), *sums)
    return rolled.select(F.col(key).alias(out_key or key), assemble("v", dim).alias("vector"),
                         "n_comments", "n_nonzero")


def community_profiles(pairs: DataFrame, dim: int = DIM) -> DataFrame:
    """``(community, vector, n_comments, n_nonzero)`` for each non-null community."""
    return roll_up(pairs.where(F.col("subreddit").isNotNull()), "subreddit", dim, "community")


def author_profiles(pairs: DataFrame, dim: int = DIM) -> DataFrame:
    """``(author, vector, n_comments, n_nonzero)`` over all of an author's rows."""
    return roll_up(pairs, "author", dim)


def comment_vectors(rows: DataFrame, words: DataFrame, columns: list[str], dim: int = DIM,
                    filtered: str = "filtered") -> DataFrame:
    """One row per input row with ``vector``, ``n_tokens`` and ``n_known``.

    Input rows may repeat, so each gets a row number taken right after the
    scan (stable under recomputation of the same files) before its tokens
    are exploded; the per-row sums are partially aggregated before the
    shuffle, so the shuffle carries one row per comment.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    exploded = numbered.select("_row", *columns, F.size(filtered).alias("n_tokens"),
                               F.explode_outer(filtered).alias("word"))
    joined = exploded.join(words, "word", "left")
    sums = [F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(dim)]
    agg = joined.groupBy("_row", *columns, "n_tokens").agg(
        F.count("nonzero").alias("n_known"), *sums)
    vector = F.when(F.col("n_tokens") > 0,
                    F.array(*[F.try_divide(F.col(f"s{i}"), F.col("n_tokens")) for i in range(dim)])
                    ).otherwise(zeros(dim))
    return agg.select(*columns, vector.alias("vector"), F.col("n_tokens").cast("int"),
                      F.col("n_known").cast("int"))
