"""Fingerprints of whole texts by context-triggered piecewise hashing."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.shingles import BYTE_VALUES, SpanHashes
from threadvec.llm.tables import text_slices, utf8
from threadvec.session import ship_package

CONTEXT = 7         # bytes that decide whether a piece ends
LEAST_BLOCK = 3     # mean piece length of the shortest texts; longer texts double it
PIECES = 64         # about the most pieces of a text at its block size
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
LONGEST = 4         # blocks in a piece; repetitive texts may never hit the value that ends one
SLICE_BYTES = 4 << 20


def fingerprints(texts: list[bytes]) -> list[str]:
    """``block:signature:coarser signature`` of each text.

    A piece ends where a rolling hash of the last seven bytes hits a value that
    comes up once in ``block`` bytes, so a change moves only the piece ends near it.
    A piece is also ended after four blocks.  Each piece gives one letter.  The coarser signature uses twice the block size.
    """
    gap = bytes(CONTEXT)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    values = (BYTE_VALUES[data] >> np.uint64(32)).astype(np.uint32)
    rolling = np.zeros(len(data), np.uint32)
    for back in range(CONTEXT):
        rolling[back:] += values[:len(values) - back] * np.uint32(3 ** back)
    rolling ^= rolling >> np.uint32(15)
    hashes = SpanHashes(data)
    out, start = [], CONTEXT
    for text in texts:
        stop = start + len(text)
        block = LEAST_BLOCK
        while len(text) > block * PIECES:
            block *= 2
        ends = start + 1 + np.flatnonzero(rolling[start:stop] % np.uint32(block) == block - 1)
        signatures = []
        for size in (block, 2 * block):
            kept = ends[rolling[ends - 1] % np.uint32(size) == size - 1]
            edges = np.unique(np.concatenate([[start], kept, [stop]]))
            for k in np.flatnonzero(np.diff(edges) > LONGEST * size)[::-1]:
                edges = np.insert(edges, k + 1, np.arange(edges[k] + LONGEST * size, edges[k + 1], LONGEST * size))
            pieces = hashes.of(edges[:-1], edges[1:])
            signatures.append(LETTERS[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode())
        out.append(f"{block}:{signatures[0]}:{signatures[1]}")
        start = stop + CONTEXT
    return out


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, how alike two fingerprints are: one minus the edit distance per letter.

    Only signatures of equal block size compare; texts without one in common score 0.
    """
    def part(c: Column, k: int) -> Column:
        return F.split_part(c, F.lit(":"), F.lit(k))

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    block_a, block_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return (F.when(a == b, 1.0)
            .when(block_a == block_b, F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
            .when(block_a == 2 * block_b, alike(part(a, 2), part(b, 3)))
            .when(block_b == 2 * block_a, alike(part(a, 3), part(b, 2)))
            .otherwise(0.0))


def _with_following(docs: DataFrame) -> DataFrame:
    """``docs`` dealt out by ``doc_id`` and sorted, each partition followed by the next one's first row.

    That row is marked ``borrowed``; the last partition borrows the very first row.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.col("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("key"))
    found = keyed.agg(F.min("key").alias("low"),
                      F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 100 * parts).alias("at")).first()
    starts = sorted({found.low, *found.at[:parts - 1]}) if found.low is not None else [0]
    table = F.array(*[F.lit(s).cast("long") for s in starts])
    part = F.size(F.filter(table, lambda s: s <= F.col("key"))) - 1
    before = F.when(F.array_contains(table, F.col("key")), F.array(
        F.struct(part.alias("part"), F.lit(False).alias("borrowed")),
        F.struct(F.pmod(part - 1, F.lit(len(starts))).alias("part"), F.lit(True).alias("borrowed"))))
    place = F.explode(F.coalesce(before, F.array(F.struct(part.alias("part"), F.lit(False).alias("borrowed")))))
    return (keyed.withColumn("place", place)
            .select("doc_id", "text", "key", "place.*")
            .repartitionById(len(starts), F.col("part"))
            .sortWithinPartitions("part", "borrowed", "key", F.xxhash64("text"))
            .select("doc_id", "text", "borrowed"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, and how they hold up when half the text is replaced.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  In the edited text, the first half of the next
    document (by ascending ``doc_id``; the first one follows the last) stands in
    for the last half.  ``near_edited`` and ``near_next`` are the likeness
    to the edited text and to the next document.

    A null text counts as empty.  Rows without an id come last; repeated ids
    are in order of a hash of their text.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row read, which still lacks its successor
        for part in text_slices(batches, "text", SLICE_BYTES):
            raw = utf8(part.column("text"))
            rows = list(zip(part.column("doc_id").to_pylist(), raw, fingerprints(raw),
                            part.column("borrowed").to_pylist()))
            pairs = []
            for row in rows:
                if waiting:
                    pairs.append((waiting, row))
                waiting = None if row[3] else row
            edited = []
            for (_, text, _, _), (_, following, _, _) in pairs:
                text = text.decode()
                half = len(text) // 2
                edited.append((len(text), (text[:len(text) - half] + following.decode()[:half]).encode()))
            prints = fingerprints([e for _, e in edited])
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0][0] for p in pairs], part.schema.field("doc_id").type),
                 pa.array([n for n, _ in edited], pa.int64()),
                 pa.array([sha256(e).hexdigest() for _, e in edited], pa.string()),
                 pa.array([p[0][2] for p in pairs], pa.string()), pa.array(prints, pa.string()),
                 pa.array([p[1][2] for p in pairs], pa.string())],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = _with_following(docs).mapInArrow(
        scan, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string,"
              " edited_fingerprint string, next string")
    mine = F.col("fingerprint")
    return (scanned.withColumn("near_edited", likeness(mine, F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(mine, F.col("next"))).drop("next"))
