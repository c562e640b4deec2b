"""Dealing documents into shards of equal bytes by a histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import numbered, written

KEY_BITS = 63
COPY_BITS = 20   # low bits of a key, which tell copies of one text apart
STEP_BITS = 10   # each round of counting divides a probed range by 2 ** STEP_BITS


def sort_key(text: Column, doc_id: Column) -> Column:
    """A non-negative 63-bit key: a hash of the text above a short hash of the id.

    Sorting by it shuffles the corpus and keeps equal texts together.
    """
    low = (1 << COPY_BITS) - 1
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)
    return high.bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def splitters(keys: DataFrame, shards: int, tolerance: float, copy_tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which shards of about equal ``size`` begin.

    Each round counts the exact sizes below evenly spaced probes in the ranges
    that still hold a splitter.  A splitter is settled once a probe is within
    ``tolerance`` of its due size, relative to a shard.  A range that holds the
    copies of a single text is divided only if its ends are off by more than
    ``copy_tolerance``.  The driver sees at most ``2 ** STEP_BITS`` counts per splitter
    and round, and there are at most seven rounds.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    found: dict[int, int] = {}
    shift = KEY_BITS
    probed = {0: [(j, 0) for j in range(1, shards)]}  # range: splitters within, and the size below it
    while probed and shift > 0:
        finer = max(COPY_BITS, shift - STEP_BITS) if shift > COPY_BITS else max(0, shift - STEP_BITS)
        inside = keys if shift == KEY_BITS else keys.where(
            F.shiftright("key", shift).isin([int(r) for r in probed]))
        counts: dict[int, list[tuple[int, int, int]]] = {}
        for row in (inside.groupBy(F.shiftright("key", finer).alias("cell"))
                    .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
            counts.setdefault(row.cell >> (shift - finer), []).append((row.cell, row.size, row.n))
        next_probed: dict[int, list[tuple[int, int]]] = {}
        for place, waiting in probed.items():
            cells = sorted(counts.get(place, []))
            for j, below in waiting:
                for cell, size, n in cells:
                    if below + size >= share * j or cell == cells[-1][0]:
                        break
                    below += size
                else:  # an empty table
                    found[j] = 0
                    continue
                off = min(share * j - below, below + size - share * j)
                allowed = share * (copy_tolerance if finer == COPY_BITS else tolerance)
                if off <= allowed or n == 1 or finer == 0:
                    found[j] = (cell if share * j - below <= below + size - share * j else cell + 1) << finer
                else:
                    next_probed.setdefault(cell, []).append((j, below))
        probed, shift = next_probed, finer
    return [found[j] for j in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001,
                    copy_tolerance: float = 0.02, keep: tuple[str, ...] = ()) -> DataFrame:
    """Puts every row into one of ``shards`` shards of about equal bytes, with a place in it.

    Returns ``doc_id, size, text_crc32, shard, slot`` and the columns named in
    ``keep``.  ``size`` is the text's UTF-8 bytes plus one.  Slots run from 0
    without gaps.  The rows move once, when they are sorted into their shards.
    Equal texts share a shard unless their group is too large for that.

    A null text counts as empty.  Repeated rows and ties are kept, each with
    its own slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", *[c for c in keep if c != "doc_id"],
                        (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    keys = written(sized.select("key", "size"), "shard-keys")
    starts = splitters(keys, shards, tolerance, copy_tolerance)
    shard = F.lit(0)
    for start in starts:
        shard = shard + (F.col("key") >= F.lit(min(start, (1 << KEY_BITS) - 1))).cast("int")
    placed = numbered(sized.withColumn("shard", shard), [F.col("key"), F.col("doc_id")],
                      within="shard", out="slot")
    return placed.drop("key")
