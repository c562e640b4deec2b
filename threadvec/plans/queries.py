"""One function per named query: ``fn(spark, data_dir, **params) -> DataFrame``.

Each reads the tables it needs from ``data_dir`` (Parquet files named after
the tables) and returns the query's result.  Jobs that also write tables
put them below the shared checkpoint folder of the session.

Thresholds default to values sized for sample data (``SAMPLE_MAX_COUNT``);
production runs pass the library constants from ``threadvec.plans.pipeline``
(``MAX_COUNT = 10000``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadvec.functions.vectors import DIM
from threadvec.operators import (activity, embedding, lsh, neighbors, profiles_view,
                                 store)
from threadvec.operators.cleaning import author_exists, with_filtered_tokens, with_tokens
from threadvec.operators.cleaning import clean_comments as clean_rows
from threadvec.plans import erasure, pipeline
from threadvec.plans.pipeline import TOP_K
from threadvec.session import scratch_path
from threadvec.sources import dump, tables
from threadvec.sources.stopwords import clean_stop_words, stop_word_list

log = logging.getLogger(__name__)

SAMPLE_MAX_COUNT = 5
SAMPLE_MIN_COUNT = 5
TRIALS = 51
# A fixed probe direction for the nearest-to-vector query.
PROBE_VECTOR = [((i * 7) % 11 - 5) / 5.0 for i in range(DIM)]


def _stop_words(spark: SparkSession, data_dir: str) -> list[str] | DataFrame:
    return stop_word_list(tables.stop_words(spark, data_dir))


def _comments(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return tables.comment_log(spark, data_dir, columns)


def _profiles(spark: SparkSession, data_dir: str) -> pipeline.Profiles:
    rows = pipeline.usable_rows(_comments(spark, data_dir), _stop_words(spark, data_dir))
    return pipeline.build_profiles(rows, tables.word_vectors(spark, data_dir))


def _candidates(spark: SparkSession, data_dir: str, profiles: pipeline.Profiles,
                max_count: int | None) -> DataFrame:
    counts = activity.community_counts(_comments(spark, data_dir, ["subreddit"]))
    return pipeline.candidates(profiles.communities, counts, max_count)


# ---------------------------------------------------------------- cleaning


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose author and body still exist."""
    return clean_rows(_comments(spark, data_dir, ["id", "author", "subreddit", "body"]))


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with their lower-case tokens of four or more letters or digits."""
    rows = clean_comments(spark, data_dir)
    return with_tokens(rows).select("id", "author", "subreddit", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments with stop words removed from their tokens."""
    rows = clean_comments(spark, data_dir)
    return (with_filtered_tokens(rows, _stop_words(spark, data_dir))
            .select("id", "author", "subreddit", "filtered", "n_removed"))


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned stop-word set, flagging words that can equal a token."""
    return clean_stop_words(tables.stop_words(spark, data_dir))


# --------------------------------------------------------------- embedding


def comment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaged word vector per clean comment."""
    rows = with_filtered_tokens(clean_comments(spark, data_dir), _stop_words(spark, data_dir))
    words = embedding.sized_for_broadcast(embedding.word_table(tables.word_vectors(spark, data_dir)))
    return embedding.comment_vectors(rows, words, ["id", "author", "subreddit"])


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of comment vectors per community."""
    return _profiles(spark, data_dir).communities.select("community", "vector", "n_comments")


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of comment vectors per author, across all communities."""
    return _profiles(spark, data_dir).authors.select("author", "vector", "n_comments")


def empty_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors and communities whose profile has no non-zero comment vector."""
    p = _profiles(spark, data_dir)
    return profiles_view.empty_profiles(p.authors, p.communities)


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between each author and each community the author posts in."""
    p = _profiles(spark, data_dir)
    return profiles_view.pair_similarity(p.pairs, p.authors, p.communities)


def author_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author names sharing one lower-cased serving key, and the published spelling."""
    return profiles_view.author_key_collisions(_comments(spark, data_dir, ["author", "body"]))


# ---------------------------------------------------------------- activity


def community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per community, every row counted, ranked by activity."""
    return activity.community_activity(_comments(spark, data_dir, ["subreddit"]))


def author_community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per existing author and community."""
    return activity.author_community_counts(_comments(spark, data_dir, ["author", "subreddit"]))


def inactive_count(spark: SparkSession, data_dir: str,
                   max_count: int = SAMPLE_MAX_COUNT) -> DataFrame:
    """How many communities are at or below ``max_count`` and how many above."""
    counts = activity.community_counts(_comments(spark, data_dir, ["subreddit"]))
    return activity.inactive_count(counts, max_count)


def top_pairs(spark: SparkSession, data_dir: str, n: int = TRIALS) -> DataFrame:
    """The busiest author-community pairs, numbered as holdout trials."""
    return activity.top_pairs(author_community_counts(spark, data_dir), n)


def active_community_profiles(spark: SparkSession, data_dir: str,
                              max_count: int = SAMPLE_MAX_COUNT) -> DataFrame:
    """Community profiles without the communities on the inactive list."""
    p = _profiles(spark, data_dir)
    counts = activity.community_counts(_comments(spark, data_dir, ["subreddit"]))
    inactive = activity.inactive_communities(counts, max_count).select("community")
    return (p.communities.join(inactive, "community", "left_anti")
            .select("community", "vector", "n_comments"))


# ------------------------------------------------------------------ search


def similar_communities(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                        k: int = TOP_K) -> DataFrame:
    """For every active community, its ``k`` most similar active communities."""
    p = _profiles(spark, data_dir)
    cands = _candidates(spark, data_dir, p, max_count)
    return neighbors.cosine_top_k(cands.select("community", "vector"), ["community"], cands, k)


def recommend_for_authors(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                          k: int = TOP_K) -> DataFrame:
    """For every author, the ``k`` most similar active communities."""
    p = _profiles(spark, data_dir)
    cands = _candidates(spark, data_dir, p, max_count)
    return neighbors.cosine_top_k(p.authors.select("author", "vector"), ["author"], cands, k,
                                  neighbor="community")


def recommendation_lists(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                         k: int = TOP_K) -> DataFrame:
    """Each author's recommendations as one ordered list."""
    p = _profiles(spark, data_dir)
    cands = _candidates(spark, data_dir, p, max_count)
    return (neighbors.cosine_lists(p.authors.select("author", "vector"), ["author"], cands, k)
            .where(F.size("recs") > 0))


def nearest_to_vector(spark: SparkSession, data_dir: str, q: list[float] | None = None,
                      max_count: int = SAMPLE_MAX_COUNT, k: int = TOP_K) -> DataFrame:
    """The active communities nearest to one vector."""
    p = _profiles(spark, data_dir)
    cands = _candidates(spark, data_dir, p, max_count)
    return neighbors.nearest_to_vector(q or PROBE_VECTOR, cands, k)


# ------------------------------------------------------------------- store


def latest_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current store content: the latest put of each namespace and key."""
    return store.latest_store_records(tables.store_puts(spark, data_dir))


def decode_store_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, size and first entry of every current stored list."""
    return store.decode_payloads(latest_store_records(spark, data_dir))


def repair_recommendation_store(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrites the store so that lookups find every valid list; returns the new content.

    Names without a valid list are set aside in a table next to it.
    """
    out_path = out_path or scratch_path(spark, "repaired_store")
    found = pipeline.cut_lineage(store.repaired_records(tables.store_puts(spark, data_dir)))
    found.where(F.col("value").isNotNull()).write.parquet(out_path)
    found.where(F.col("value").isNull()).select("namespace", "key", "n_names").write.parquet(f"{out_path}_set_aside")
    return spark.read.parquet(out_path)


def explode_store_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed community of every current, valid stored list."""
    return store.explode_lists(latest_store_records(spark, data_dir))


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 stored communities for each lookup request."""
    return store.lookup(tables.lookup_requests(spark, data_dir), latest_store_records(spark, data_dir))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found and missing lookups per normalized kind."""
    return store.lookup_misses(tables.lookup_requests(spark, data_dir),
                               latest_store_records(spark, data_dir))


# ----------------------------------------------------------------- serving


# --------------------------------------------------------------- ingestion


def list_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump objects waiting for conversion with line counts, sizes and arrival span."""
    return dump.list_dump_files(tables.comment_dump(spark, data_dir))


def dump_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields and JSON value kinds per dump file."""
    return dump.schema_drift(tables.comment_dump(spark, data_dir))


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One widened SQL type per top-level field over all dump lines."""
    return dump.infer_schema(tables.comment_dump(spark, data_dir))


def scan_comment_table(spark: SparkSession, data_dir: str, community: str = "AskTheCommons",
                       start: str = "2025-02-01T00:00:00Z",
                       end: str = "2025-03-01T00:00:00Z") -> DataFrame:
    """Comments of one community in a half-open time range; the filter reaches the scan.

    Bounds are ISO-8601 instants; give a zone (``Z`` for UTC) so the range
    does not depend on the session time zone.
    """
    rows = _comments(spark, data_dir, ["id", "author", "subreddit", "body", "created_utc"])
    return rows.where((F.col("subreddit") == community)
                      & (F.col("created_utc") >= F.lit(start).cast("timestamp"))
                      & (F.col("created_utc") < F.lit(end).cast("timestamp")))


# -------------------------------------------------------------- evaluation


def _holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pipeline.holdout_rows(_comments(spark, data_dir), _stop_words(spark, data_dir))
    return pipeline.build_profiles(rows, tables.word_vectors(spark, data_dir)).pairs


# ---------------------------------------------------------------- training


def _usable_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.usable_rows(_comments(spark, data_dir), _stop_words(spark, data_dir))


# ------------------------------------------------------- approximate search

LSH_TABLES = 16
LSH_BITS = 8
SEARCH_BITS = 10  # one table; more bits give smaller buckets, which are visited in a finer order


def cosine_lsh_index(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                     n_tables: int = LSH_TABLES, n_bits: int = LSH_BITS,
                     out_path: str | None = None) -> DataFrame:
    """Buckets of every active community in each hash table; the index is written."""
    out_path = out_path or scratch_path(spark, "lsh_index")
    p = _profiles(spark, data_dir)
    cands = _candidates(spark, data_dir, p, max_count)
    index = lsh.build_index(cands, lsh.hyperplanes(n_tables, n_bits))
    index.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _approximate(spark: SparkSession, data_dir: str, of_authors: bool, max_count: int, k: int,
                 n_bits: int, recall: float) -> DataFrame:
    p = _profiles(spark, data_dir)
    cands = pipeline.cut_lineage(_candidates(spark, data_dir, p, max_count))
    planes = lsh.hyperplanes(1, n_bits)[0]
    if of_authors:
        authors = pipeline.cut_lineage(p.authors.select("author", "vector"))
        return lsh.approximate_top_k(authors, "author", cands, planes, k, recall)
    return lsh.approximate_top_k(cands, "community", cands, planes, k, recall, neighbor="neighbor")


def approximate_recommend_for_authors(spark: SparkSession, data_dir: str,
                                      max_count: int = SAMPLE_MAX_COUNT, k: int = TOP_K,
                                      n_bits: int = SEARCH_BITS, recall: float = lsh.RECALL) -> DataFrame:
    """Author recommendations that score only communities in the hash buckets nearest to the author."""
    return _approximate(spark, data_dir, True, max_count, k, n_bits, recall)


def approximate_similar_communities(spark: SparkSession, data_dir: str,
                                    max_count: int = SAMPLE_MAX_COUNT, k: int = TOP_K,
                                    n_bits: int = SEARCH_BITS, recall: float = lsh.RECALL) -> DataFrame:
    """Similar communities among those in the nearest hash buckets."""
    return _approximate(spark, data_dir, False, max_count, k, n_bits, recall)


def widening_lsh_search(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                        k: int = TOP_K, n_bits: int = SEARCH_BITS, enough: int | None = None) -> DataFrame:
    """Author search that widens bucket by bucket until an author has ``enough`` candidates.

    By default as many as a sample of the authors needs for the usual recall.
    """
    if enough is None:
        return _approximate(spark, data_dir, True, max_count, k, n_bits, lsh.RECALL)
    p = _profiles(spark, data_dir)
    cands = pipeline.cut_lineage(_candidates(spark, data_dir, p, max_count))
    search = lsh.nearest_buckets(lsh.hyperplanes(1, n_bits)[0], enough / max(cands.count(), 1))
    return neighbors.cosine_top_k(p.authors, ["author"], cands, k, neighbor="community", prepare=search)


def lsh_recall_report(spark: SparkSession, data_dir: str, max_count: int = SAMPLE_MAX_COUNT,
                      k: int = 20, settings: list[tuple[int, float]] | None = None) -> DataFrame:
    """Recall against exact search and share of pairs scored, per (bits, wanted recall)."""
    p = _profiles(spark, data_dir)
    cands = pipeline.cut_lineage(_candidates(spark, data_dir, p, max_count))
    authors = pipeline.cut_lineage(pipeline.nonzero(p.authors).select("author", "vector"))
    exact = pipeline.cut_lineage(neighbors.cosine_top_k(authors, ["author"], cands, k,
                                                        neighbor="community"))
    out = []
    for n_bits, wanted in settings or [(8, 0.8), (SEARCH_BITS, 0.8), (SEARCH_BITS, lsh.RECALL)]:
        planes = lsh.hyperplanes(1, n_bits)[0]
        share = lsh.share_for_recall(authors, "author", cands, planes, k, wanted)
        approx = neighbors.cosine_top_k(authors, ["author"], cands, k, neighbor="community",
                                        prepare=lsh.nearest_buckets(planes, share))
        out.append((n_bits, wanted, k, lsh.recall(approx, exact, "author"),
                    lsh.scored_share(authors, cands, planes, share, k)))
    return spark.createDataFrame(out, "n_bits int, wanted_recall double, k int, recall double, "
                                      "share_scored double")


# ------------------------------------------------------------ incremental
