import numpy as np

from threadvec.operators import lsh, neighbors


def vectors(spark, key, n, seed):
    rng = np.random.default_rng(seed)
    rows = [(f"{key}{i:03d}", rng.standard_normal(25).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, f"{key} string, vector array<double>")


def test_same_direction_same_buckets_and_seeded():
    planes = lsh.hyperplanes(4, 8, 5)
    v = np.random.default_rng(1).standard_normal((3, 5))
    assert (lsh.bucket_codes(v, planes) == lsh.bucket_codes(v * 3.5, planes)).all()
    assert (lsh.hyperplanes(4, 8, 5) == planes).all()


def test_search_finds_k_and_meets_recall_without_scoring_every_pair(spark):
    cands, authors = vectors(spark, "community", 300, 7), vectors(spark, "author", 60, 8)
    planes = lsh.hyperplanes(1, 10)[0]
    exact = neighbors.cosine_top_k(authors, ["author"], cands, 10, neighbor="community")
    approx = lsh.approximate_top_k(authors, "author", cands, planes, 10)
    counts = approx.groupBy("author").count().collect()
    assert len(counts) == 60 and all(r["count"] == 10 for r in counts)
    assert approx.select("author", "community").distinct().count() == 600
    assert lsh.recall(approx, exact, "author") >= 0.9
    share = lsh.share_for_recall(authors, "author", cands, planes, 10)
    assert 0 < lsh.scored_share(authors, cands, planes, share, 10) < 1


def test_search_of_all_buckets_is_exact(spark):
    cands, authors = vectors(spark, "community", 80, 3), vectors(spark, "author", 20, 4)
    everything = lsh.nearest_buckets(lsh.hyperplanes(1, 6)[0], 1.0)
    found = [neighbors.cosine_top_k(authors, ["author"], cands, 100, **options)
             .select("author", "rank", "neighbor").orderBy("author", "rank").collect()
             for options in ({}, {"prepare": everything})]
    assert found[0] == found[1] and len(found[0]) == 20 * 80


def test_excluded_names_are_left_out_before_the_cut(spark):
    cands = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [1.0, 0.1]), ("c", [1.0, 0.5])],
                                  "community string, vector array<double>")
    queries = spark.createDataFrame([("x", [1.0, 0.0], ["a", "unknown"]), ("y", [1.0, 0.0], []),
                                     ("z", [1.0, 0.0], ["a", "b", "c"])],
                                    "author string, vector array<double>, seen array<string>")
    for prepare in (neighbors.every_candidate, lsh.nearest_buckets(lsh.hyperplanes(1, 2, 2)[0], 1.0)):
        found = neighbors.cosine_top_k(queries, ["author"], cands, 2, dim=2, exclude="seen", prepare=prepare)
        assert [(r.author, r.rank, r.neighbor) for r in found.orderBy("author", "rank").collect()] == [
            ("x", 1, "b"), ("x", 2, "c"), ("y", 1, "a"), ("y", 2, "b")]


def test_no_candidates_give_no_rows(spark):
    cands, authors = vectors(spark, "community", 3, 3).limit(0), vectors(spark, "author", 2, 4)
    assert lsh.approximate_top_k(authors, "author", cands, lsh.hyperplanes(1, 6)[0], 5).count() == 0
