"""Views over profile tables: lookups, empty profiles, pair similarity, key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.functions.vectors import DIM, cosine
from threadvec.operators.cleaning import author_exists, body_exists
from threadvec.sources.keyed import only_keys

KINDS = ("author", "subreddit")


def strip_space(col: str) -> F.Column:
    """Text without surrounding white space."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def normalized_kind(col: str = "kind") -> F.Column:
    """``author`` / ``subreddit`` after trimming and lower-casing; anything else is null."""
    k = F.lower(strip_space(col))
    return F.when(k.isin(*KINDS), k)


def profile_lookup(requests: DataFrame, authors: DataFrame, communities: DataFrame) -> DataFrame:
    """``(request_id, kind, name, vector)`` for requests of a known kind; null vector on a miss.

    A few requests read only their own profiles from tables written by key.
    """
    reqs = (requests.select("request_id", normalized_kind().alias("kind"),
                            strip_space("query").alias("name"))
            .where(F.col("kind").isNotNull()))
    authors = only_keys(authors, "author", reqs.where("kind = 'author'").select("name"))
    communities = only_keys(communities, "community", reqs.where("kind = 'subreddit'").select("name"))
    keyed = (authors.select(F.lit("author").alias("kind"), F.col("author").alias("name"), "vector")
             .unionByName(communities.select(F.lit("subreddit").alias("kind"),
                                             F.col("community").alias("name"), "vector")))
    return reqs.join(keyed, ["kind", "name"], "left").select("request_id", "kind", "name", "vector")


def empty_profiles(authors: DataFrame, communities: DataFrame) -> DataFrame:
    """``(kind, name, n_comments)`` for profiles with no non-zero comment vector."""
    a = authors.where(F.col("n_nonzero") == 0).select(
        F.lit("author").alias("kind"), F.col("author").alias("name"), "n_comments")
    c = communities.where(F.col("n_nonzero") == 0).select(
        F.lit("community").alias("kind"), F.col("community").alias("name"), "n_comments")
    return a.unionByName(c)


def pair_similarity(pairs: DataFrame, authors: DataFrame, communities: DataFrame,
                    dim: int = DIM) -> DataFrame:
    """``(author, community, n_comments, similarity)`` for pairs whose profiles are both non-zero."""
    p = pairs.where(F.col("subreddit").isNotNull()).select(
        "author", F.col("subreddit").alias("community"), "n_comments")
    a = authors.where(F.col("n_nonzero") > 0).select("author", F.col("vector").alias("_a"))
    c = communities.where(F.col("n_nonzero") > 0).select("community", F.col("vector").alias("_c"))
    joined = p.join(a, "author").join(c, "community")
    return (joined.select("author", "community", "n_comments",
                          cosine("_a", "_c", dim).alias("similarity"))
            .where(F.col("similarity").isNotNull()))


def author_key_collisions(comments: DataFrame) -> DataFrame:
    """``(key, spellings, winner)`` for lower-cased author keys shared by several names."""
    names = comments.where(author_exists() & body_exists()).select("author").distinct()
    grouped = names.groupBy(F.lower("author").alias("key")).agg(
        F.sort_array(F.collect_list("author")).alias("spellings"))
    return (grouped.where(F.size("spellings") >= 2)
            .select("key", "spellings", F.col("spellings")[0].alias("winner")))
