"""Named queries over a folder of tables, each ``fn(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadvec.llm.clustering import cluster_vectors
from threadvec.llm.decontamination import find_contamination
from threadvec.llm.fingerprints import fingerprint_edits
from threadvec.llm.languages import identify_languages, language_profiles
from threadvec.llm.mixing import mix_sources
from threadvec.llm.near_duplicates import near_duplicates
from threadvec.llm.personal_data import KINDS, find_personal_data
from threadvec.llm.phrases import find_phrases
from threadvec.llm.quality import learn_preferences, score_quality
from threadvec.llm.repeated_lines import repeated_lines
from threadvec.llm.sharding import shard_documents
from threadvec.llm.tables import documents
from threadvec.llm.vector_links import link_vectors


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weights 5, 2, 1 takes."""
    return (mix_sources(documents(spark, data_dir))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie in passages of benchmark items, and how many items."""
    found = find_contamination(documents(spark, data_dir),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of about equal bytes."""
    return (shard_documents(documents(spark, data_dir))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies, and how many different texts are linked to its own."""
    return near_duplicates(documents(spark, data_dir))


def held_out() -> Column:
    """Whether a document is kept out of learning: one in three, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    profiles = language_profiles(docs.where(~held_out()))
    return (identify_languages(docs, profiles)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited copy and to the next document."""
    return fingerprint_edits(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet")
              .where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    preferences = learn_preferences(docs, labels)
    return (score_quality(docs, preferences)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many addresses and numbers every document holds, and where."""
    found = find_personal_data(documents(spark, data_dir))
    kinds = F.transform("exact", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list("exact"), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def lines_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line but for two edits at most."""
    return repeated_lines(documents(spark, data_dir)).withColumn("n_repeated", F.size("repeated"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return find_phrases(documents(spark, data_dir))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-equal vectors, its group, and whether it is the one to keep."""
    return (link_vectors(_embeddings(spark, data_dir))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector, with the distances summed up per cluster and in all."""
    assigned, centroids = cluster_vectors(_embeddings(spark, data_dir))
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)
    about = (sums.join(sums.agg(F.sum("cluster_inertia").alias("inertia")))
             .join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster"))
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
