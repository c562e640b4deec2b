"""Exact cosine nearest neighbours between profile vectors.

Ranking rule everywhere: cosine similarity, highest first, compared after
rounding to 9 decimals, ties broken by candidate name ascending (code-point
order); ranks start at 1 without gaps and at most ``k`` are kept.  Zero
vectors take part on neither side.

Plan.  The candidate side is small by construction (each candidate needs
more than ``max_count`` comments), so it is counted, gathered once as a
unit-normalised matrix and broadcast.  Query rows (authors or communities)
stay partitioned; each Arrow batch is scored with one matrix product and
only its top ``k`` leave the task, as one list per row, so no pair that was
scored becomes a row and nothing is shuffled.  Candidate sets above the
broadcast bound are split into blocks of bounded size, each block is
searched the same way, and each key's lists are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from threadvec.functions.vectors import DIM, cosine, is_nonzero
from threadvec.session import cut_lineage, ship_package

# 25 doubles and a name per candidate: about 250 bytes, so 400k candidates
# broadcast as roughly 100 MB.
MAX_BROADCAST_CANDIDATES = 400_000
# Entries of the similarity block scored at once in a task (8 bytes each).
SCORE_BLOCK_ENTRIES = 8_000_000
ROUND_SCALE = 1e9
ABSENT = -2.0  # below every similarity: no candidate in this place
PAIRS = ArrayType(StructType().add("community", StringType()).add("similarity", DoubleType()))

# From unit query rows, k, and the (rows, candidates) to leave out, to the
# best candidates' places and similarities, best first.
Search = Callable[[np.ndarray, int, tuple], tuple[np.ndarray, np.ndarray]]


def rounded_scores(sims: np.ndarray) -> np.ndarray:
    """Similarities rounded half away from zero to 9 decimals, as integers."""
    return (np.sign(sims) * np.floor(np.abs(sims) * ROUND_SCALE + 0.5)).astype(np.int64)


def order_keys(sims: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """One int64 per score whose descending order is the ranking order.

    ``places`` are the candidates' places in name order, which break ties:
    ``rounded * n + (n - 1 - place)`` is unique per row and larger is better.
    """
    return rounded_scores(sims) * n + (n - 1 - places)


def best_columns(keys: np.ndarray, k: int) -> np.ndarray:
    """Columns of the largest ``k`` keys per row (all if there are fewer), largest first."""
    part = np.tile(np.arange(keys.shape[1]), (keys.shape[0], 1))
    if k < keys.shape[1]:
        part = np.argpartition(-keys, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(keys, part, axis=1), axis=1, kind="stable")
    return np.take_along_axis(part, order, axis=1)


def every_candidate(unit: np.ndarray) -> Search:
    """The exact search: scores all rows of ``unit``, the candidates' unit vectors in name order."""
    places = np.arange(len(unit))

    def search(queries: np.ndarray, k: int, left_out: tuple) -> tuple[np.ndarray, np.ndarray]:
        sims = queries @ unit.T
        sims[left_out] = ABSENT
        found = best_columns(order_keys(sims, places, len(unit)), k)
        return found, np.take_along_axis(sims, found, axis=1)

    return search


def unit_rows(mat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(mat, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    return mat / safe[:, None], norms > 0


def list_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """An ``array<double>`` Arrow column of fixed-length lists as a 2-D array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(arr), dim)


def gather_candidates(candidates: DataFrame, name: str, vector: str, dim: int,
                      limit: int = MAX_BROADCAST_CANDIDATES) -> tuple[list[str], np.ndarray] | None:
    """Names sorted ascending and their unit vectors, or ``None`` above ``limit`` rows."""
    bounded = candidates.select(name, vector).limit(limit + 1)
    table = bounded.toArrow()
    if table.num_rows > limit:
        return None
    names = table.column(name).to_pylist()
    mat = list_matrix(table.column(vector), dim) if table.num_rows else np.zeros((0, dim))
    order = np.argsort(np.array(names, dtype=object), kind="stable") if names else np.array([], int)
    names = [names[i] for i in order]
    unit, _ = unit_rows(mat[order]) if len(order) else (mat, None)
    return names, unit


def _left_out(lists: pa.Array, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and candidate places of the names listed per row."""
    places = pc.index_in(lists.flatten(), value_set=names)
    known = pc.is_valid(places)
    return (pc.list_parent_indices(lists).filter(known).to_numpy(zero_copy_only=False),
            places.filter(known).to_numpy(zero_copy_only=False))


def _search_block(queries: DataFrame, key_cols: list[str], vector: str, bc: Broadcast, k: int,
                  dim: int, exclude: str | None, prepare: Callable[[np.ndarray], Search]) -> DataFrame:
    ship_package(queries.sparkSession)

    def run(batches):
        names, unit = bc.value
        if not names:
            return
        names = pa.array(names, pa.string())
        search = prepare(unit)
        step = max(1, SCORE_BLOCK_ENTRIES // len(names))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                rows, _ = unit_rows(list_matrix(part.column(vector), dim))
                left_out = _left_out(part.column(exclude), names) if exclude else ([], [])
                found, sims = search(rows, k, left_out)
                real = sims > ABSENT
                ends = np.append(0, real.sum(axis=1).cumsum()).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [names.take(pa.array(found[real])), pa.array(np.clip(sims[real], -1.0, 1.0))],
                    ["community", "similarity"])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in key_cols), pa.ListArray.from_arrays(pa.array(ends), pairs)],
                    [*key_cols, "recs"])

    schema = StructType([queries.schema[c] for c in key_cols]).add("recs", PAIRS)
    return queries.select(*key_cols, vector, *([exclude] if exclude else [])).mapInArrow(run, schema)


def merged_lists(parts: DataFrame, key_cols: list[str], k: int) -> DataFrame:
    """One ranked list of the ``k`` best entries for each key, from several lists ``(*key_cols, recs)``."""
    merged = parts.groupBy(*key_cols).agg(F.flatten(F.collect_list("recs")).alias("recs"))
    ranked = F.array_sort(F.transform("recs", lambda r: F.struct(
        (-F.round(r["similarity"], 9)).alias("order"), r["community"].alias("community"),
        r["similarity"].alias("similarity"))))
    return merged.select(*key_cols, F.transform(F.slice(ranked, 1, k), lambda r: F.struct(
        r["community"].alias("community"), r["similarity"].alias("similarity"))).alias("recs"))


def cosine_lists(queries: DataFrame, key_cols: list[str], candidates: DataFrame, k: int,
                 vector: str = "vector", candidate_name: str = "community", dim: int = DIM,
                 max_broadcast: int = MAX_BROADCAST_CANDIDATES, exclude: str | None = None,
                 prepare: Callable[[np.ndarray], Search] = every_candidate) -> DataFrame:
    """``(*key_cols, recs)``: the ``k`` nearest candidates of every query row as one ranked list.

    ``recs`` holds ``(community, similarity)`` pairs.  Names in the array
    column ``exclude`` are left out of that row's list before the cut.
    Queries and candidates with a zero vector are ignored.  ``prepare`` makes the
    search from the candidates' unit vectors, by default the exact one.
    """
    candidates = candidates.where(is_nonzero(vector))
    queries = queries.where(is_nonzero(vector))
    gathered = gather_candidates(candidates, candidate_name, vector, dim, max_broadcast)
    broadcast = queries.sparkSession.sparkContext.broadcast
    if gathered is not None:
        return _search_block(queries, key_cols, vector, broadcast(gathered), k, dim, exclude, prepare)
    # Blocks of half the bound on average, since hashing fills them unevenly.
    n_blocks = -(-candidates.count() // max(1, max_broadcast // 2))
    parts = []
    for b in range(n_blocks):
        block = candidates.where(F.pmod(F.xxhash64(candidate_name), F.lit(n_blocks)) == b)
        gathered = gather_candidates(block, candidate_name, vector, dim, max_broadcast)
        if gathered is None:
            raise ValueError("a candidate block exceeds the broadcast bound")
        block = broadcast(gathered)
        # Written, so that the block can be released before the next one.
        parts.append(cut_lineage(_search_block(queries, key_cols, vector, block, k, dim, exclude, prepare), "block_lists"))
        block.destroy()
    return merged_lists(reduce(DataFrame.unionByName, parts), key_cols, k)


def ranked_rows(lists: DataFrame, key_cols: list[str], neighbor: str = "community") -> DataFrame:
    """``(*key_cols, rank, neighbor, similarity)``: one row per entry of the ranked lists."""
    return lists.select(*key_cols, F.posexplode("recs").alias("_place", "_rec")).select(
        *key_cols, (F.col("_place") + 1).alias("rank"), F.col("_rec.community").alias(neighbor),
        F.col("_rec.similarity").alias("similarity"))


def cosine_top_k(queries: DataFrame, key_cols: list[str], candidates: DataFrame, k: int,
                 neighbor: str = "neighbor", **options) -> DataFrame:
    """``(*key_cols, rank, neighbor, similarity)``: the lists of :func:`cosine_lists` as rows."""
    return ranked_rows(cosine_lists(queries, key_cols, candidates, k, **options), key_cols, neighbor)


def nearest_to_vector(q: list[float], candidates: DataFrame, k: int, dim: int = DIM) -> DataFrame:
    """``(rank, community, similarity)`` for one query vector; none when ``q`` is all zeros."""
    query = F.array(*[F.lit(float(x)) for x in q])
    nearest = (candidates.select("community", "vector", query.alias("_q"))
               .select("community", cosine("vector", "_q", dim).alias("similarity"))
               .where(F.col("similarity").isNotNull())
               .orderBy(F.round("similarity", 9).desc(), "community").limit(k))
    # At most k rows are left, so one task can number them.
    order = Window.partitionBy(F.lit(0)).orderBy(F.round("similarity", 9).desc(), "community")
    return nearest.select(F.row_number().over(order).alias("rank"), "community", "similarity")
