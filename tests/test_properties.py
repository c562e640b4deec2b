"""Generated inputs checked against plain-Python references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from threadvec.functions.text import tokenize
from threadvec.operators import neighbors

# Letters, digits, separators and a few characters whose case changes matter.
ALPHABET = st.sampled_from(list("abcXYZ019_ -'.,!\n\t") + ["é", "ß", "İ", "Σ", "ü", "日", "😀", "K"])


def python_tokens(text):
    return [t for t in re.split("[^a-z0-9]+", text.lower()) if len(t) >= 4]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=40))
def test_tokenizer_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", tokenize("body").alias("t")).collect()}
    assert all(got[i] == python_tokens(t) for i, t in enumerate(texts))


def brute_force(q, names, c, k):
    out = {}
    for qi, qv in q.items():
        if not np.any(qv):
            continue
        rows = []
        for name, cv in zip(names, c):
            if not np.any(cv):
                continue
            sim = float(qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv)))
            rows.append((-round(sim, 9), name, sim))
        rows.sort()
        out[qi] = [(name, sim) for _, name, sim in rows[:k]]
    return out


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=12))
def test_top_k_matches_brute_force_with_ties(spark, seed, k):
    rng = np.random.default_rng(seed)
    base = rng.integers(-2, 3, size=(12, 3)).astype(float)
    c = np.vstack([base, base[:5] * 2.0, np.zeros((1, 3))])  # repeats give exact ties
    names = [f"c{i:02d}" for i in range(len(c))]
    q = {f"q{i}": rng.integers(-2, 3, size=3).astype(float) for i in range(6)}
    cands = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, c)],
                                  "community string, vector array<double>")
    queries = spark.createDataFrame([(n, v.tolist()) for n, v in q.items()],
                                    "author string, vector array<double>")
    got = {}
    for r in neighbors.cosine_top_k(queries, ["author"], cands, k, neighbor="community",
                                    dim=3).collect():
        got.setdefault(r.author, []).append((r.rank, r.community, r.similarity))
    expected = brute_force(q, names, c, k)
    assert set(got) == set(expected)
    for a, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1] for r in rows] == [n for n, _ in expected[a]]
        assert all(abs(r[2] - s) < 1e-9 for r, (_, s) in zip(rows, expected[a]))
