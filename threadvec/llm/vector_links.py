"""Groups of near-equal vectors, by an exact metric range join.

Vectors with a cosine of at least the threshold lie within a fixed angle of each
other.  Some vectors serve as pivots, and every vector belongs to the cell of its
nearest pivot.  By the triangle inequality a cell can only hold partners of a
vector from elsewhere if that vector lies near enough to the cell, so it is
copied there and nowhere else.  Then each cell is joined alone, in blocks of
bounded size, as matrix products.  Exact copies are one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from threadvec.llm.components import components
from threadvec.llm.tables import written
from threadvec.session import ship_package

THRESHOLD = 0.93
CELL_ROWS = 8192  # vectors for each pivot
MAX_PIVOTS = 1024
BLOCK_VALUES = 1 << 20  # components in a block, as 8-byte numbers
SLICE_VALUES = 1 << 22  # similarities held at once
SLACK = 1e-9  # for rounding, in favour of a copy


def unit_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def usable() -> Column:
    """Whether a row can be linked: it has an id, a label, and finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
            & F.exists("embedding", lambda x: x != 0))


def _cells(groups: DataFrame, pivots: np.ndarray, angle: float) -> DataFrame:
    """``groups`` with the ``cell`` of every vector, and a copy for each later cell that may hold partners."""
    width = pivots.shape[1]
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    reach = 2 * np.sin(angle / 2)  # the angle as a straight distance

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius = np.full(len(pivots), -1.0)
        for batch in batches:
            if batch.num_rows:
                near = unit_matrix(batch.column("embedding"), width) @ pivots.T
                own = near.argmax(axis=1)
                np.maximum.at(radius, own, np.arccos(np.clip(near.max(axis=1), -1, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots), dtype=np.int32)), pa.array(radius)], ["cell", "radius"])

    radius = np.full(len(pivots), -1.0)
    for row in groups.select("embedding").mapInArrow(nearest, "cell int, radius double").groupBy("cell").agg(
            F.max("radius").alias("radius")).collect():
        radius[row.cell] = row.radius

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_matrix(batch.column("embedding"), width) @ pivots.T
            own = near.argmax(axis=1)
            # Neither the plane between two pivots nor the cell's outer bound may be too far away.
            plane = near.max(axis=1, keepdims=True) - near <= reach * apart[own] + SLACK
            bound = np.arccos(np.clip(near, -1, 1)) <= radius + angle + SLACK
            later = np.arange(len(pivots)) > own[:, None]
            rows, cells = np.nonzero((plane & bound & later) | (np.arange(len(pivots)) == own[:, None]))
            for start in range(0, len(rows), batch.num_rows):
                some = slice(start, start + batch.num_rows)
                out = batch.take(pa.array(rows[some]))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(cells[some], pa.int32()), pa.array(own[rows[some]] == cells[some])],
                    [*out.schema.names, "cell", "resident"])

    schema = StructType([*groups.schema, StructField("cell", IntegerType()), StructField("resident", BooleanType())])
    return groups.mapInArrow(place, schema)


def _blocks(placed: DataFrame, dim: int) -> DataFrame:
    """A row for every pair of blocks ``left <= right`` of a cell that a vector takes part in.

    A cell's own vectors fill the first ``own`` blocks, copies from elsewhere the rest;
    these are compared with the cell's own vectors only.
    """
    size = max(1, BLOCK_VALUES // dim)
    cell = ["label", "dim", "cell"]
    needed = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("resident") / size).cast("int").alias("own"),
        F.ceil(F.count_if(~F.col("resident")) / size).cast("int").alias("others"))
    own, others, block = F.col("own"), F.col("others"), F.col("block")
    partners = F.when(F.col("resident"), F.sequence(F.lit(0), own + others - 1)).otherwise(F.sequence(F.lit(0), own - 1))
    return (placed.join(needed.where("own > 0"), cell)
            .withColumn("block", F.when(F.col("resident"), F.pmod(F.xxhash64("id"), own))
                        .otherwise(own + F.pmod(F.xxhash64("id"), F.greatest(others, F.lit(1)))).cast("int"))
            .select(*cell, "id", "n", "embedding", "block", F.explode(partners).alias("partner"))
            .withColumn("left", F.least(block, "partner")).withColumn("right", F.greatest(block, "partner")))


def _compare(threshold: float):
    """Joins one pair of blocks: the links of every vector, and the smallest id it is connected to there."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = key[3].as_py(), key[4].as_py()
        table = table.sort_by("id").combine_chunks()
        block = table["block"].to_numpy()
        units = unit_matrix(table["embedding"].combine_chunks(), key[1].as_py())
        weight = table["n"].to_numpy()
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        root = np.arange(len(block))
        links = np.zeros(len(block), np.int64)
        step = max(1, SLICE_VALUES // max(1, len(columns)))
        for start in range(0, len(rows), step):
            part = rows[start:start + step]
            near = units[part] @ units[columns].T >= threshold
            near &= part[:, None] != columns
            links[part] += near @ weight[columns]
            if left != right:
                links[columns] += weight[part] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                joined = root[np.append(columns[near[i]], part[i])]
                if (joined != joined[0]).any():
                    same = np.zeros(len(root), bool)
                    same[joined] = True
                    root[same[root]] = joined.min()
        linked = links > 0
        ids = table["id"].combine_chunks()
        return pa.table({"id": ids.filter(pa.array(linked)), "root": ids.take(pa.array(root[linked])), "links": links[linked]})

    return run


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id)``: how many vectors of its label each one is linked to, and its group.

    Two vectors are linked if they have the same label and length and a cosine of
    at least ``threshold``.  ``component_id`` is the smallest id that links lead to, the vector's own included.

    A vector that is null, empty, all zero, or holds a null, NaN or infinite component, and one
    without a label or an id, has no links and its own id.  Repeated rows are linked
    like other copies.  Different vectors under one id share their links.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", F.when(usable(), F.col("label")).alias("label"), "embedding")
    groups = written(rows.where(F.col("label").isNotNull()).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")).withColumn("dim", F.size("embedding")), "vectors")
    n, dim = groups.agg(F.count(F.lit(1)), F.max("dim")).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    chosen = groups.orderBy(F.xxhash64("id"), "embedding").limit(min(MAX_PIVOTS, -(-n // cell_rows))).select("embedding")
    pivots = unit_matrix(chosen.toArrow()["embedding"].combine_chunks(), dim)
    placed = written(_cells(groups, pivots, float(np.arccos(threshold))), "cells")
    kind = groups.schema["id"].dataType.simpleString()
    found = written(_blocks(placed, dim).groupBy("label", "dim", "cell", "left", "right").applyInArrow(
        _compare(threshold), f"id {kind}, root {kind}, links bigint"), "links")
    linked = (found.groupBy("id").agg(F.sum("links").alias("links"))
              .join(components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))), F.col("id") == F.col("node"), "left")
              .select("id", "links", "root"))
    groups = groups.join(linked, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
