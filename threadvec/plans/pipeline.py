"""Stages of the recommendation batch, shared by the jobs and queries.

The stages follow the production order: clean and tokenize comments, embed
them with a word table, sum profiles, count activity, pick candidates and
search.  Pair sums are the expensive stage; they are checkpointed once to
the shared checkpoint folder so both profile roll-ups, size checks and
searches reuse them instead of re-reading the comments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadvec.functions.vectors import DIM, is_nonzero
from threadvec.operators import activity, embedding
from threadvec.operators.cleaning import author_exists, clean_comments, with_filtered_tokens
from threadvec.session import cut_lineage

# Library defaults are the production constants.
MAX_COUNT = 10_000
TOP_K = 100
SHOWN = 20


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions ``df`` when its scan gives fewer tasks than the cluster has cores.

    Few, large row groups (small tables written in one piece) would put all
    text work in one task; large tables already have many splits and are
    left alone, so this never adds a shuffle of a big input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class Profiles:
    """Pair sums and the two profile tables derived from them."""

    pairs: DataFrame
    dim: int = DIM

    @property
    def communities(self) -> DataFrame:
        return embedding.community_profiles(self.pairs, self.dim)

    @property
    def authors(self) -> DataFrame:
        return embedding.author_profiles(self.pairs, self.dim)


def usable_rows(comments: DataFrame, stop_words: list[str] | DataFrame) -> DataFrame:
    """Clean comments with their stop-word-free tokens in ``filtered``."""
    rows = spread(clean_comments(comments.select("author", "subreddit", "body")))
    return with_filtered_tokens(rows, stop_words)


def holdout_rows(comments: DataFrame, stop_words: list[str] | DataFrame, *keep: str) -> DataFrame:
    """Rows of existing authors with every kind of body; a null body has no tokens.

    ``keep`` names further columns to keep.
    """
    rows = spread(comments.select("author", "subreddit", "body", *keep).where(author_exists()))
    return with_filtered_tokens(rows, stop_words)


def build_profiles(rows: DataFrame, word_vectors: DataFrame, dim: int = DIM,
                   checkpoint: bool = True) -> Profiles:
    words = embedding.sized_for_broadcast(embedding.word_table(word_vectors, dim))
    pairs = embedding.pair_sums(rows, words, ["author", "subreddit"], dim)
    if checkpoint:
        pairs = cut_lineage(pairs, "pair_sums")
    return Profiles(pairs, dim)


def candidates(community_profiles: DataFrame, counts: DataFrame,
               max_count: int | None) -> DataFrame:
    """Active communities (more than ``max_count`` rows of any kind) with a non-zero profile."""
    active = activity.active_communities(counts, max_count).select("community")
    return (community_profiles.join(active, "community", "left_semi")
            .where(is_nonzero("vector")))


def nonzero(profiles: DataFrame) -> DataFrame:
    return profiles.where(is_nonzero("vector"))
