"""Document quality scores learned from preference pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from threadvec.llm.tables import numbered, probably_in, text_slices, utf8, written
from threadvec.session import ship_package

RIVALS = 4  # preference pairs per document of the rarer label
SLICE_BYTES = 4 << 20
ASCII = 128
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(text: bytes) -> np.ndarray:
    """What a text is made of: how common each ASCII character is, and its words, lines and repetition."""
    n = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n_words = max(1, len(words))
    return np.concatenate([np.sqrt(counts[:ASCII] / n), [
        np.sqrt(counts[ASCII:].sum() / n), np.log1p(len(text)) / 10,
        (n - counts[WHITE].sum()) / n_words / 10, len(set(words)) / n_words,
        len(set(lines)) / len(lines), np.log1p(n_words / len(lines)) / 10]])


def _described(docs: DataFrame, keep: list[str]) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = [features(t) for t in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(rows, pa.list_(pa.float64()))],
                                             [*keep, "features"])

    return docs.select("text", *keep).mapInArrow(describe, docs.select(*keep).schema.add("features", ArrayType(DoubleType())))


def _quantiles(scores: DataFrame, n: int, shares: list[float]) -> list[float]:
    """The exact quantiles of the ``n`` rows of ``scores (doc_id, score)``, between two ranks in proportion."""
    places = [share * (n - 1) for share in shares]
    wanted = {int(p) for p in places} | {min(int(p) + 1, n - 1) for p in places}
    ranked = numbered(scores, [F.col("score"), F.col("doc_id")]).where(F.col("position").isin(*wanted))
    at = {r.position: r.score for r in ranked.collect()}
    return [at[int(p)] + (p - int(p)) * (at[min(int(p) + 1, n - 1)] - at[int(p)]) for p in places]


def learn_preferences(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """Weights, threshold and scale of a score that ranks documents of label 1 above those of label 0.

    Learns from all rows of ``labels (doc_id, label)``; other labels than 0 and 1 are ignored, and
    so are repeated ids.  A document beats each of a few rivals of the other
    label; the chance of that is the logistic function of the difference of
    their scores, which are linear in :func:`features`.  The threshold is the quantile of
    the labelled documents' scores at the share of label 0.  Returns ``None`` if a label is missing.
    """
    ship_package(docs.sparkSession)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").dropDuplicates(["doc_id"])
    chosen = probably_in(docs.select("doc_id", "text"), "doc_id", ids.select("doc_id"))
    described = _described(chosen, ["doc_id"]).join(ids, "doc_id").dropDuplicates(["doc_id"])
    rows = written(numbered(described, order, within="label", out="place"), "quality-features")
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    good = rows.where("label = 1").select(F.col("features").alias("good"), F.col("place").alias("a"))
    bad = rows.where("label = 0").select(F.col("features").alias("bad"), F.col("place").alias("b"))
    n_pairs = RIVALS * max(sizes.values())
    pairs = (rows.sparkSession.range(n_pairs)
             .select((F.col("id") % sizes[1]).alias("a"), (F.xxhash64("id") % sizes[0]).alias("b"), F.col("id"))
             .withColumn("b", F.abs("b")).join(good, "a").join(bad, "b"))
    won = (F.col("id") % 2).cast("double")  # half of the pairs are told from the loser's side
    sign = F.when(won == 1, 1.0).otherwise(-1.0)
    games = pairs.select(won.alias("label"), F.zip_with("good", "bad", lambda g, b: g - b).alias("gap"), sign.alias("sign"))
    games = games.select("label", array_to_vector(F.transform("gap", lambda x: x * F.col("sign"))).alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(games)
    weights = model.coefficients.toArray()
    score = F.aggregate(F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w),
                        F.lit(0.0), lambda total, x: total + x)
    share = sizes[0] / (sizes[0] + sizes[1])
    threshold, low, high = _quantiles(rows.select("doc_id", score.alias("score")), sum(sizes.values()), [share, 0.05, 0.95])
    return weights, float(threshold), max(high - low, 1e-9) / 8


def score_quality(docs: DataFrame, preferences: tuple[np.ndarray, float, float] | None,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs``' columns ``keep`` and a ``score`` from 0 to 1 for every row; 0.5 is the threshold.

    A null text counts as empty, and empty texts are scored like any other.
    Without preferences every score is 0.5.
    """
    ship_package(docs.sparkSession)
    weights, threshold, scale = preferences or (np.zeros(len(features(b""))), 0.0, 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", SLICE_BYTES):
            rows = np.array([features(t) for t in utf8(part.column("_text"))])
            above = np.clip((rows @ weights - threshold) / scale, -30, 30)
            yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(len(keep))), pa.array(1 / (1 + np.exp(-above)))],
                                             [*keep, "score"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        score, docs.select(*keep).schema.add("score", "double"))
