"""A hand-checked fixture: two-dimensional word vectors and eleven comments."""

import pytest

from threadvec.operators import activity, neighbors, profiles_view
from threadvec.plans import pipeline

WORDS = [("spark", [4.0, 0.0]), ("pasta", [0.0, 4.0]), ("table", [2.0, 2.0])]
COMMENTS = [
    ("1", "Ann", "Data", "Spark spark, JUST a table_table!"),
    ("2", "Ann", "Data", "spark unknown"),
    ("3", "Ann", "Food", "pasta table"),
    ("4", "Bob", "Food", "pasta about pasta"),
    ("5", "Bob", "Food", "[deleted]"),
    ("6", "[deleted]", "Data", "spark"),
    ("7", "Bob", "Data", "table"),
    ("8", "Cy", "Tiny", "ok :)"),
    ("9", "ann", "Food", "spark"),
    ("10", None, "Food", "pasta"),
    ("11", "Bob", "Data", None),
]
STOP = ["about", "just"]


@pytest.fixture(scope="module")
def frames(spark):
    comments = spark.createDataFrame(COMMENTS, "id string, author string, subreddit string, body string")
    words = spark.createDataFrame(WORDS, "word string, vector array<double>")
    rows = pipeline.usable_rows(comments, STOP)
    profiles = pipeline.build_profiles(rows, words, dim=2)
    return comments, words, profiles


def _vecs(df, key):
    return {r[key]: [round(x, 6) for x in r.vector] for r in df.collect()}


def test_profiles(frames):
    _, _, p = frames
    assert _vecs(p.communities, "community") == {"Data": [7, 3], "Food": [5, 7], "Tiny": [0, 0]}
    assert _vecs(p.authors, "author") == {"Ann": [6, 4], "Bob": [2, 6], "Cy": [0, 0], "ann": [4, 0]}


def test_activity_counts_deleted_rows(spark, frames):
    comments, _, _ = frames
    counts = {r.community: r.n_comments for r in activity.community_counts(comments).collect()}
    assert counts == {"Data": 5, "Food": 5, "Tiny": 1}


def test_recommendations(spark, frames):
    comments, _, p = frames
    counts = activity.community_counts(comments)
    cands = pipeline.candidates(p.communities, counts, 1)
    recs = neighbors.cosine_top_k(p.authors.select("author", "vector"), ["author"], cands, 100,
                                  neighbor="community", dim=2)
    got = {(r.author, r.rank): (r.community, round(r.similarity, 6)) for r in recs.collect()}
    assert got == {
        ("Ann", 1): ("Data", 0.983282), ("Ann", 2): ("Food", 0.934998),
        ("Bob", 1): ("Food", 0.955779), ("Bob", 2): ("Data", 0.664364),
        ("ann", 1): ("Data", 0.919145), ("ann", 2): ("Food", 0.581238),
    }
    sims = neighbors.cosine_top_k(cands.select("community", "vector"), ["community"], cands, 100,
                                  dim=2)
    got = {(r.community, r.rank): (r.neighbor, round(r.similarity, 6)) for r in sims.collect()}
    assert got[("Data", 1)] == ("Data", 1.0) and got[("Data", 2)] == ("Food", 0.854788)


def test_k_cut_and_ties(spark):
    cands = spark.createDataFrame(
        [("b", [1.0, 0.0]), ("a", [2.0, 0.0]), ("c", [0.0, 1.0]), ("z", [0.0, 0.0]),
         ("d", [-1.0, 0.0])], "community string, vector array<double>")
    q = spark.createDataFrame([("x", [1.0, 0.0]), ("zero", [0.0, 0.0])], "k string, vector array<double>")
    got = [(r.rank, r.neighbor) for r in
           neighbors.cosine_top_k(q, ["k"], cands, 2, dim=2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]
    all_rows = neighbors.cosine_top_k(q, ["k"], cands, 10, dim=2).collect()
    assert len(all_rows) == 4 and {r.k for r in all_rows} == {"x"}


def test_key_collision_and_empty_profiles(spark, frames):
    comments, _, p = frames
    coll = profiles_view.author_key_collisions(comments).collect()
    assert [(r.key, r.spellings, r.winner) for r in coll] == [("ann", ["Ann", "ann"], "Ann")]
    empty = {(r.kind, r.name) for r in profiles_view.empty_profiles(p.authors, p.communities).collect()}
    assert empty == {("author", "Cy"), ("community", "Tiny")}


def test_blocked_search_equals_broadcast_search(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    cands = spark.createDataFrame([(f"c{i:02d}", rng.standard_normal(4).tolist()) for i in range(40)],
                                  "community string, vector array<double>")
    q = spark.createDataFrame([(f"a{i}", rng.standard_normal(4).tolist()) for i in range(25)],
                              "author string, vector array<double>")
    whole = neighbors.cosine_top_k(q, ["author"], cands, 7, neighbor="community", dim=4)
    blocked = neighbors.cosine_top_k(q, ["author"], cands, 7, neighbor="community", dim=4,
                                     max_broadcast=6)
    a = sorted((r.author, r.rank, r.community, round(r.similarity, 9)) for r in whole.collect())
    b = sorted((r.author, r.rank, r.community, round(r.similarity, 9)) for r in blocked.collect())
    assert a == b and len(a) == 25 * 7
