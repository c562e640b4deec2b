"""Groups of near-duplicate documents by a Jaccard join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.llm.components import components
from threadvec.llm.shingles import N_HASHES, minhashes, shingles
from threadvec.llm.tables import probably_in, text_slices, utf8, written
from threadvec.session import ship_package

SIMILARITY = 0.8
BAND_ROWS = 5         # 32 bands of 5 values miss 3 in a million pairs of similarity 0.8
BAND_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 62, (N_HASHES // BAND_ROWS, BAND_ROWS)) * 2 + 1
SLICE_BYTES = 2 << 20
STEP = 32           # MinHash values compared before each decision
TOLERANCE = 1e-10   # a pair is dropped when it is less likely than this to be similar
BLOCK_TEXTS = 1000    # texts compared with one another in one task
BLOCK_BYTES = 16 << 20


def least_agreement(similarity: float, tolerance: float, step: int = STEP) -> list[int]:
    """How many of the first ``step``, ``2 * step`` ... MinHash values a pair must share to stay.

    With every similarity equally likely at first, the chance that a pair
    sharing ``m`` of ``n`` values reaches ``similarity`` is that of at most
    ``m`` successes in ``n + 1`` trials at that rate.
    """
    least = []
    for n in range(step, N_HASHES + 1, step):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def similar_pairs(texts: list[bytes], block: np.ndarray, across: bool, similarity: float,
                  least: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later texts whose shingle sets are similar; with ``across`` those of other blocks only."""
    hashes, counts = shingles(texts)
    signatures = minhashes(hashes, counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    numbers = np.unique(hashes, return_inverse=True)[1]
    pairs = np.unique(owner * (int(numbers.max(initial=0)) + 1) + numbers)
    owner, numbers = np.divmod(pairs, int(numbers.max(initial=0)) + 1)
    sizes = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(numbers.max(initial=0)) + 1, bool)
    for a in range(len(texts) - 1):
        later = np.arange(a + 1, len(texts))
        later = later[sizes[later] > 0]
        if across:
            later = later[block[later] != block[a]]
        agreed = np.zeros(len(later), np.int64)
        for k, enough in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            agreed += (signatures[later, part] == signatures[a, part]).sum(axis=1)
            later, agreed = later[agreed >= enough], agreed[agreed >= enough]
        if not len(later) or not sizes[a]:
            continue
        own = numbers[starts[a]:starts[a] + sizes[a]]
        marked[own] = True
        ends = np.cumsum(sizes[later])
        places = np.arange(ends[-1]) + np.repeat(starts[later] - (ends - sizes[later]), sizes[later])
        shared = np.add.reduceat(marked[numbers[places]].astype(np.int64), ends - sizes[later])
        marked[own] = False
        later = later[shared >= similarity * (sizes[later] + sizes[a] - shared) - 1e-9]
        if len(later):
            yield a, later


def _bands(docs: DataFrame) -> DataFrame:
    """``docs (id, copy_a, copy_b, text)`` with a hash of each band of MinHash values in place of the text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            hashes, counts = shingles(utf8(part.column("text")))
            values = minhashes(hashes, counts).astype(np.int64).reshape(len(counts), -1, BAND_ROWS)
            bands = (values * BAND_WEIGHTS).sum(axis=2) + np.arange(values.shape[1])
            lists = [row if n else None for row, n in zip(bands, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "copy_a", "copy_b")), pa.array(lists, pa.list_(pa.int64()))],
                ["id", "copy_a", "copy_b", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, copy_a bigint, copy_b bigint, bands array<bigint>")


def _compare(texts: DataFrame, similarity: float) -> DataFrame:
    """``(id, root, links)`` from ``texts (id, block, text)`` grouped by candidate group and pair of blocks.

    A block paired with itself is compared within, and two blocks with each other only, even if one is empty.
    """
    least = least_agreement(similarity, TOLERANCE)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        across = key[1] != key[2]
        table = table.sort_by("id").combine_chunks()
        label = np.arange(table.num_rows)
        links = np.zeros(table.num_rows, np.int64)
        for a, later in similar_pairs(utf8(table["text"].chunk(0)), table["block"].to_numpy(), across, similarity, least):
            links[a] += len(later)
            links[later] += 1
            joined = np.unique(np.append(label[later], label[a]))
            label[np.isin(label, joined)] = joined[0]
        linked = np.flatnonzero(links)
        return pa.table({"id": table["id"].take(linked), "root": table["id"].take(label[linked]),
                         "links": links[linked]})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.groupBy("group", "left", "right").applyInArrow(compare, f"id {kind}, root {kind}, links bigint")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, n_links)``: groups of documents that are copies or near copies.

    Two different texts are linked when the Jaccard similarity of their sets
    of five-word shingles is at least ``similarity``.  A class holds all
    documents that links or equal texts connect; ``class_id`` is its smallest
    ``doc_id``.  ``n_links`` counts the different texts linked to the document's.

    Equal texts are compared once.  Texts that share a band of MinHash values
    are candidates; connected candidates meet in one task, in blocks of bounded
    size if they are many.  There, pairs are dropped as soon as their MinHash
    values make the similarity improbable, and the rest are verified on their full shingle sets.
    No pair becomes a row.

    A null text counts as empty.  Texts without words are linked to none, and
    are in one class when equal.  Rows are kept if repeated or without an id.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("copy_a"),
                        F.xxhash64(F.lit(1), text).alias("copy_b"), text.alias("text"))
    signed = written(_bands(keyed), "bands")
    firsts = written(signed.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first")), "first-copies")
    bands = (written(signed.select("id", "bands").join(firsts.select(F.col("first").alias("id")), "id", "left_semi"),
                     "first-bands").select("id", F.explode("bands").alias("band")))
    shared = written(bands.groupBy("band").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1).select("band", "low"), "shared-bands")
    links = probably_in(bands, "band", shared.select("band")).join(shared, "band")
    groups = written(components(links.select(F.col("id").alias("a"), F.col("low").alias("b"))), "candidate-groups")
    candidates = groups.select(F.col("node").alias("id"), F.col("root").alias("group"))
    texts = written(probably_in(keyed.select("id", "text"), "id", candidates.select("id"))
                    .join(candidates, "id").dropDuplicates(["id"]), "candidate-texts")
    blocks = texts.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
                   F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (texts.join(blocks, "group").withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "group", "block", "text", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right")))
    linked = written(_compare(paired, similarity), "linked-texts")
    roots = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (firsts.join(links.withColumnRenamed("id", "first"), "first", "left")
               .join(roots.withColumnRenamed("node", "first"), "first", "left"))
    return (signed.select("id", "copy_a", "copy_b").join(classes, ["copy_a", "copy_b"])
            .select(F.col("id").alias("doc_id"), F.coalesce("root", "first").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))
