"""Vector operators against plain numpy, on small made-up vectors with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadvec.llm import queries, vector_links
from threadvec.llm.clustering import cluster_vectors
from threadvec.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9000, None, 1), (9001, [0.0] * 64, 1), (9002, [None] * 64, 1), (9003, [float("nan")] * 64, 1), (9004, [], 1),
       (9005, [float("inf")] + [1.0] * 63, 1), (9006, [1.0] * 3, 1), (9007, [2.0] * 3, 1), (9008, [1.0] * 64, None)]


def vectors(n=400):
    """Made-up groups of near copies, exact copies, a chain, and unrelated vectors."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 64))
    rows = []
    for i in range(n):
        center = centers[min(i % 20, 11)]
        noise = rng.normal(size=64) * (0.02, 0.2, 0.28, 1.5)[i % 4]
        rows.append((center + noise).astype(np.float32).tolist())
    rows += [rows[7]] * 60
    turn = [[float(np.cos(a)), float(np.sin(a))] + [0.0] * 62 for a in np.arange(0, 3, 0.3)]
    rng.shuffle(turn)
    return [(i, v, i % 3 % 2) for i, v in enumerate(rows)] + [(5000 + i, v, 7) for i, v in enumerate(turn)]


def linked(rows, threshold=0.93):
    """Links and groups by comparing all pairs."""
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links, root = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    pairs = [(a[0], b[0]) for x, a in enumerate(good) for b in good[:x] if a[2] == b[2] and len(a[1]) == len(b[1])
             and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= threshold]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (links[i], root[i]) for i in links}


@pytest.mark.parametrize("cell_rows, block_values", [(8192, 1 << 20), (20, 1 << 20), (60, 64 * 30)])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_rows, block_values):
    monkeypatch.setattr(vector_links, "BLOCK_VALUES", block_values)
    rows = vectors() + ODD
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "n", "cell", "dim", "root", "block")})
    got = link_vectors(table, cell_rows=cell_rows).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == linked(rows)


def test_links_with_missing_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (2, [1.0, 0.01], 1)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (None, 0, None)]
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert link_vectors(spark.createDataFrame(ODD[:2], SCHEMA)).count() == 2


def clustered(rows, k=40, rounds=5):
    kept = {i: [int(np.floor(float(x) * 256)) for x in v] for i, v, _ in rows
            if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        own = assign()
        for j in range(len(centroids)):
            if members := [kept[i] for i, (_, cluster) in own.items() if cluster == j]:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


def test_clusters_equal_plain_arithmetic(spark, tmp_path):
    rows = vectors(200) + ODD
    spark.createDataFrame(rows, SCHEMA).withColumn("cluster", F.lit("x")).write.parquet(f"{tmp_path}/embeddings.parquet")
    own, centroids = clustered(rows)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = queries.vector_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == own and len(got) == len(own)
    for r in got:
        assert r.cluster_inertia == sum(d for d, j in own.values() if j == r.cluster)
        assert r.inertia == sum(d for d, _ in own.values()) and r.centroid_sha256 == digests[r.cluster]


def test_clusters_of_few_or_no_vectors(spark):
    one = [1.0] * 64
    assigned, centroids = cluster_vectors(spark.createDataFrame([(1, one, 1), (1, one, 1), (None, one, 1), *ODD[:4]], SCHEMA))
    # Copies start equal centroids, of which the first takes all; the all-zero vector has its own.
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (1, 0), (1, 0), (9001, 0)]
    assert centroids.count() == 4
    assigned, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert assigned.count() == 0 and centroids.count() == 0
