"""Centroid clustering of vectors in exact integer arithmetic.

Every vector keeps its dot product with every centroid next to it.  When the
centroids move, only the components that changed are multiplied and added, and
the nearest centroid follows from the new products.  Each round is written to
the shared folder, so a lost executor repeats its part of one round at most.
Only the centroids themselves pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import written
from threadvec.session import ship_package

SCALE = 256  # integer steps per unit
LARGEST = 1 << 26  # beyond it a squared distance of 64 components may not fit in 64 bits
STATE = "vec_id {}, vector array<int>, products array<bigint>, cluster int, distance bigint"


def integer_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """``(vec_id, vector)`` of the usable rows, each component as ``floor(SCALE * x)``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return vectors.where((F.size("embedding") == dim) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def follow(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` after the centroids moved: its products, and every vector's nearest centroid."""
    moved = centroids - before
    parts = [(j, at) for j in range(len(moved)) if len(at := np.flatnonzero(moved[j]))]
    lengths = (centroids ** 2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            products = _matrix(batch.column("products"), len(centroids)).copy()
            for j, at in parts:
                products[:, j] += vectors[:, at] @ moved[j, at]
            distances = lengths - 2 * products
            cluster = distances.argmin(axis=1)  # of equal distances the first
            distance = distances[np.arange(len(cluster)), cluster] + (vectors ** 2).sum(axis=1)
            ends = pa.array(np.arange(len(products) + 1) * len(centroids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(products.ravel())),
                 pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "vector", "products", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "vector", "products").mapInArrow(update, STATE.format(kind))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dim: int = 64,
                    seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, cluster, distance)`` of every usable vector, and ``(cluster, centroid)``.

    The centroids start as ``k`` vectors picked by a hash of their ids.  Each
    round assigns every vector to the nearest one (squared Euclidean distance,
    ties to the smaller number) and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.  A last assignment follows.

    Vectors that are null, of another length, or hold a null, NaN or infinite
    component or one of 2^18 or more in size have no row.  Repeated rows count each time.  With fewer
    vectors than ``k`` each starts a cluster; without any, both tables are empty.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = integer_vectors(vectors, dim)
    centroids = first_centroids(usable, k, seed).reshape(-1, dim)
    before = np.zeros_like(centroids)
    state = usable.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for _ in range(rounds):
        state = written(follow(state, before, centroids), "clusters")
        before, centroids = centroids, centroids.copy()
        sums = F.array(*[F.sum(F.col("vector")[i].cast("long")) for i in range(dim)])
        for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums")).collect():
            centroids[row.cluster] = [total // row.n for total in row.sums]
    state = written(follow(state, before, centroids), "clusters")
    last = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return state.select("vec_id", "cluster", "distance"), last
