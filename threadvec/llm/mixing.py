"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import numbered, written

WORD = r"[^\x20\x09-\x0D]+"  # a word is a run of anything but ASCII white space
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)``: how many words of each source the mix should hold.

    Sources in name order (null last) take ``weights`` in turn and share the
    total size by weight.  No source may exceed ``max_copies`` times its own
    size; what it can't take is shared among the others by weight.  So every
    target is the smaller of that bound and weight times one common level,
    and the level is found by raising it until the targets use up the total.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("position") % len(weights) + 1).cast("int"))
    sources = written(ranked.select("source", "source_size", weight.alias("_weight"),
                                    (F.col("source_size") * max_copies).cast("double").alias("_bound")),
                      "mix-sources")
    level, bounded = 0.0, -1
    while True:
        over = F.col("_bound") < F.col("_weight") * level
        now = sources.agg(F.sum("source_size").alias("total"),
                          F.count(F.when(over, 1)).alias("bounded"),
                          F.sum(F.when(over, F.col("_bound")).otherwise(0.0)).alias("taken"),
                          F.sum(F.when(over, 0.0).otherwise(F.col("_weight"))).alias("open")).first()
        if now.bounded == bounded or not now.open:
            break
        bounded = now.bounded
        level = (float(now.total) - now.taken) / now.open
    return sources.select("source", "source_size",
                          F.least("_bound", F.col("_weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_copies: int = MAX_COPIES, seed: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix repeats each document: ``doc_id, source, size, source_size, target, copies, taken``.

    Every document of a source is expected ``target / source_size`` times.
    These expectations are summed up along the source's documents, one random
    offset (fixed by ``seed`` and the source) is added, and a document is
    taken once for every whole number its stretch of the sum crosses.  The
    documents are in order of size, so that the words taken stay within about
    one document of the target.

    A null text has no words; null sources form one source; a document without
    words may be repeated but adds nothing.  Repeated rows count separately.
    An empty table gives an empty result.  Columns named in ``keep`` are passed through, others ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *keep)
    order = [F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    rows = numbered(sized, order, within="source")
    targets = source_targets(rows, weights, max_copies).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = (F.floor((F.col("position") + 1) * rate + offset)
               - F.floor(F.col("position") * rate + offset))
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", crossed.cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), *keep))
