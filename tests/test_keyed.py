"""Reading a few profiles by name from a large stored table."""

import pytest

from threadvec.operators.profiles_view import profile_lookup


def rows_read(df):
    """Collects ``df`` and returns its rows with the number of rows its scan passed on."""
    rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return rows, leaves.head().metrics().apply("numOutputRows").value()


def test_lookup_finds_exact_names_of_each_kind(spark):
    authors = spark.createDataFrame([("Ann", [1.0])], "author string, vector array<double>")
    communities = spark.createDataFrame([("Ann", [2.0]), ("Data", [3.0])], "community string, vector array<double>")
    requests = spark.createDataFrame([(1, " Author", " Ann "), (2, "subreddit", "Ann"), (3, "author", "ann"), (4, "user", "Ann"),
                                      (5, "subreddit", None)], "request_id long, kind string, query string")
    found = {r.request_id: r.vector for r in profile_lookup(requests, authors, communities).collect()}
    assert found == {1: [1.0], 2: [2.0], 3: None, 5: None}
