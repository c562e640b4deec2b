"""Approximate cosine search with random-hyperplane (sign) hashing.

A hash table holds ``n_bits`` random hyperplanes drawn from a seeded
Gaussian; a vector's bucket is the bit pattern of the signs of its dot
products with them (Charikar, STOC 2002).  Scaling a vector keeps its signs,
so profiles pointing the same way share their bucket.

The search widens from a query's own bucket to the next nearest ones
(multi-probe hashing, Lv et al., VLDB 2007): a bucket is as far as the query
is from the hyperplanes that part them.  It stops when the buckets visited hold
a given share of the candidates, and scores only those.  The share is not
guessed: a sample of queries tells how far the search must widen to find the
wanted part of their exact neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from threadvec.functions.vectors import DIM, is_nonzero
from threadvec.operators.neighbors import (ABSENT, Search, best_columns, cosine_top_k, every_candidate,
                                           list_matrix, order_keys, unit_rows)
from threadvec.session import ship_package

SEED = 42
RECALL = 0.94
SAMPLE_QUERIES = 400
SAMPLE_CANDIDATES = 20_000


def hyperplanes(n_tables: int, n_bits: int, dim: int = DIM, seed: int = SEED) -> np.ndarray:
    """``(n_tables, n_bits, dim)`` Gaussian hyperplane normals; the same seed gives the same planes."""
    return np.random.default_rng(seed).standard_normal((n_tables, n_bits, dim))


def bucket_codes(mat: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``(rows, n_tables)`` int64 buckets: sign bits of the dot products, first plane highest."""
    n_tables, n_bits, dim = planes.shape
    dots = mat @ planes.reshape(n_tables * n_bits, dim).T
    bits = (dots >= 0).reshape(-1, n_tables, n_bits).astype(np.int64)
    weights = (1 << np.arange(n_bits - 1, -1, -1)).astype(np.int64)
    return bits @ weights


def with_buckets(df: DataFrame, key: str, vector: str, planes: np.ndarray) -> DataFrame:
    """``(key, table_id, bucket)``: one row per table for every row of ``df``.

    All tables' dot products are one matrix product per Arrow batch; the
    hyperplanes travel in the closure (``n_tables * n_bits * dim`` doubles).
    """
    key_field = df.schema[key]
    schema = StructType([key_field, StructField("table_id", IntegerType(), False),
                         StructField("bucket", LongType(), False)])
    arrow_schema = pa.schema([pa.field(key, to_arrow_type(key_field.dataType)),
                              pa.field("table_id", pa.int32()), pa.field("bucket", pa.int64())])
    n_tables, _, dim = planes.shape
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes = bucket_codes(list_matrix(batch.column(vector), dim), planes)
            rows = np.repeat(np.arange(batch.num_rows), n_tables)
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key).take(pa.array(rows)),
                "table_id": pa.array(np.tile(np.arange(n_tables, dtype=np.int32), batch.num_rows)),
                "bucket": pa.array(codes.ravel(), pa.int64()),
            }, schema=arrow_schema)

    return df.select(key, vector).mapInArrow(run, schema)


def build_index(candidates: DataFrame, planes: np.ndarray, name: str = "community",
                vector: str = "vector") -> DataFrame:
    """``(table_id, community, bucket)`` for every candidate with a non-zero vector."""
    return with_buckets(candidates.where(is_nonzero(vector)), name, vector, planes).select(
        "table_id", F.col(name).alias("community"), "bucket")


class Buckets:
    """The filled buckets of one hash table over the candidates' unit vectors."""

    def __init__(self, unit: np.ndarray, planes: np.ndarray):
        self.planes = planes
        codes = bucket_codes(unit, planes[None])[:, 0]
        filled, self.bucket_of, self.sizes = np.unique(codes, return_inverse=True, return_counts=True)
        self.members = np.argsort(codes, kind="stable")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.signs = (filled[:, None] >> np.arange(len(planes) - 1, -1, -1) & 1).astype(float)

    def ahead(self, queries: np.ndarray) -> np.ndarray:
        """``(queries, buckets)``: how many candidates lie in buckets nearer to the query."""
        dots = queries @ self.planes.T
        apart = np.maximum(dots, 0) @ (1 - self.signs).T + np.maximum(-dots, 0) @ self.signs.T
        order = np.argsort(apart, axis=1, kind="stable")
        sizes = self.sizes[order]
        ahead = np.empty_like(order)
        np.put_along_axis(ahead, order, np.cumsum(sizes, axis=1) - sizes, axis=1)
        return ahead


def pool_size(share: float, k: int, n: int) -> int:
    return min(n, max(k, int(np.ceil(share * n))))


def nearest_buckets(planes: np.ndarray, share: float) -> Callable[[np.ndarray], Search]:
    """A search of the nearest buckets until they hold ``share`` of the candidates, and ``k`` at least."""

    def prepare(unit: np.ndarray) -> Search:
        buckets, n = Buckets(unit, planes), len(unit)
        grouped = unit[buckets.members]

        def search(queries: np.ndarray, k: int, left_out: tuple) -> tuple[np.ndarray, np.ndarray]:
            pool, ahead = pool_size(share, k, n), buckets.ahead(queries)
            sims = np.full((len(queries), pool + int(buckets.sizes.max())), ABSENT)
            places = np.zeros(sims.shape, np.int64)
            for b, (start, size) in enumerate(zip(buckets.starts, buckets.sizes)):
                rows = np.flatnonzero(ahead[:, b] < pool)
                at = rows[:, None], ahead[rows, b][:, None] + np.arange(size)
                sims[at] = queries[rows] @ grouped[start:start + size].T
                places[at] = buckets.members[start:start + size]
            if len(left_out[0]):
                pairs = np.arange(len(queries))[:, None] * n + places
                sims[np.isin(pairs, left_out[0] * n + left_out[1])] = ABSENT
            found = best_columns(order_keys(sims, places, n), k)
            return np.take_along_axis(places, found, axis=1), np.take_along_axis(sims, found, axis=1)

        return search

    return prepare


def _sample(df: DataFrame, key: str, size: int, dim: int) -> np.ndarray:
    rows = df.where(is_nonzero("vector")).orderBy(F.xxhash64(key), key).select("vector").limit(size).toArrow()
    return unit_rows(list_matrix(rows.column("vector"), dim))[0] if rows.num_rows else np.zeros((0, dim))


def share_for_recall(queries: DataFrame, key: str, candidates: DataFrame, planes: np.ndarray, k: int,
                     recall: float = RECALL) -> float:
    """The share of candidates to score so that ``recall`` of the exact nearest ``k`` are found.

    Measured with ``SAMPLE_QUERIES`` queries and at most ``SAMPLE_CANDIDATES``
    candidates.  With more candidates than that, the nearest ``k`` are nearer than in
    the sample and easier to find, so the share errs on the safe side.
    """
    dim = planes.shape[1]
    unit = _sample(candidates, "community", SAMPLE_CANDIDATES, dim)
    rows = _sample(queries, key, SAMPLE_QUERIES, dim)
    if not len(unit) or not len(rows):
        return 1.0
    buckets = Buckets(unit, planes)
    nearest, _ = every_candidate(unit)(rows, k, ([], []))
    ahead = np.take_along_axis(buckets.ahead(rows), buckets.bucket_of[nearest], axis=1)
    return (float(np.quantile(ahead, recall, method="higher")) + 1) / len(unit)


def approximate_top_k(queries: DataFrame, key: str, candidates: DataFrame, planes: np.ndarray, k: int,
                      recall: float = RECALL, neighbor: str = "community") -> DataFrame:
    """``(key, rank, neighbor, similarity)`` with ``min(k, |candidates|)`` rows per query.

    ``planes`` are those of one hash table.  Both inputs are read twice.
    """
    share = share_for_recall(queries, key, candidates, planes, k, recall)
    return cosine_top_k(queries, [key], candidates, k, neighbor, dim=planes.shape[1],
                        prepare=nearest_buckets(planes, share))


def scored_share(queries: DataFrame, candidates: DataFrame, planes: np.ndarray, share: float, k: int) -> float:
    """Share of all (query, candidate) pairs that the search scores.

    Counted like the search itself, with the number of candidates it scores in place of a similarity.
    """

    def prepare(unit: np.ndarray) -> Search:
        buckets = Buckets(unit, planes)

        def count(rows: np.ndarray, _: int, left_out: tuple) -> tuple[np.ndarray, np.ndarray]:
            visited = buckets.ahead(rows) < pool_size(share, k, len(unit))
            return np.zeros((len(rows), 1), np.int64), (visited @ buckets.sizes / len(unit))[:, None]

        return count

    shares = cosine_top_k(queries.select(F.lit(0).alias("_all"), "vector"), ["_all"], candidates, 1,
                          dim=planes.shape[1], prepare=prepare)
    return shares.agg(F.avg("similarity")).first()[0] or 0.0


def recall(approx: DataFrame, exact: DataFrame, key: str) -> float:
    """Share of exact ``(key, community)`` rows that the approximate result also returns."""
    e = exact.select(key, "community")
    hit = e.join(approx.select(key, "community"), [key, "community"], "left_semi").count()
    total = e.count()
    return hit / total if total else 1.0
