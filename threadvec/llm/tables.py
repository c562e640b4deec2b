"""Helpers shared by the operators: written tables, row positions and bounded text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadvec.session import scratch_path

KEY_MAP_BITS = 27
ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so later steps reread it instead of recomputing it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], within: str | None = None,
             out: str = "position") -> DataFrame:
    """Adds each row's 0-based position in ``order``, per value of ``within`` if given.

    Rows are range-partitioned by the whole order, so a value of ``within``
    that holds most rows spreads over many tasks.  A position is the row's
    index in its partition plus the rows of its group in earlier partitions;
    only one row per partition and group goes through that prefix sum.
    Nulls in ``within`` form one group.  ``order`` should be total.
    """
    keys = [F.col(within)] if within else []
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    rows = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "positions")
    rows = rows.withColumn("_part", F.shiftright("_row", ROW_BITS))
    runs = rows.groupBy("_part", *keys).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*keys).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("_part").alias("_run_part"), *[k.alias("_run_key") for k in keys], "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    same = F.col("_part") == F.col("_run_part")
    if within:
        same = same & F.col(within).eqNullSafe(F.col("_run_key"))
    return (rows.join(runs, same)
            .withColumn(out, F.col("_row") - F.col("_first") + F.col("_earlier"))
            .drop("_row", "_part", "_run_part", "_run_key", "_first", "_earlier"))


def probably_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` may occur in the only column of ``keys``.

    All rows whose value occurs are kept, and few others, so that a join that
    follows moves little.  The hashed keys are held as bitmaps of a fixed total size (16 MB), whatever
    their number; the more keys there are, the more other rows pass.
    """
    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(1 << KEY_MAP_BITS))

    key, = keys.columns
    words = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda k: F.conv(
        F.hex(F.substring("_bits", 8 * k + 1, F.lit(8))), 16, -10).cast("long"))
    maps = (keys.select(place(key).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
            .select("_bucket", words.alias("_words")))
    bit = F.bitmap_bit_position(place(column))
    word = F.element_at("_words", (F.shiftright(bit, 6) + 1).cast("int"))
    # The first of a word's eight bytes is its highest; bits count from the lowest within a byte.
    down = (bit.bitwiseAND(F.lit(63))).bitwiseXOR(F.lit(56)).cast("int")
    return (df.withColumn("_bucket", F.bitmap_bucket_number(place(column)))
            .join(F.broadcast(maps), "_bucket")
            .where(F.call_function("shiftright", word, down).bitwiseAND(F.lit(1)) == 1)
            .select(*df.columns))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``max_bytes`` of text, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null is an empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
