"""Store payload decoding against Python's json module."""

import json
import os
from datetime import datetime

import pytest

from threadvec.operators import store
from threadvec.sources import tables


def _decode(value):
    try:
        items = json.loads(value)
    except ValueError:
        return None
    if not isinstance(items, list):
        return None
    for e in items:
        if not (isinstance(e, list) and len(e) == 2 and isinstance(e[0], str)
                and isinstance(e[1], (int, float)) and not isinstance(e[1], bool)):
            return None
    return items


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_python(spark, data_root, folder):
    current = store.latest_store_records(tables.store_puts(spark, os.path.join(data_root, folder)))
    rows = current.collect()
    decoded = {(r.namespace, r.key): r for r in store.decode_payloads(current).collect()}
    for r in rows:
        items = _decode(r.value)
        d = decoded[(r.namespace, r.key)]
        assert d.valid == (items is not None)
        if items:
            assert d.n_items == len(items)
            assert d.top_community == items[0][0]
            assert abs(d.top_similarity - items[0][1]) < 1e-12


def test_latest_put_wins_and_ties_take_greatest_value(spark):
    from datetime import datetime
    puts = spark.createDataFrame(
        [("author", "ann", '[["A", 0.5]]', datetime(2025, 1, 1)),
         ("author", "ann", '[["B", 0.5]]', datetime(2025, 1, 2)),
         ("author", "ann", '[["C", 0.5]]', datetime(2025, 1, 2)),
         ("authorknn", "ann", '[["D", 0.5]]', datetime(2025, 1, 3))],
        "namespace string, key string, value string, written_at timestamp")
    got = {(r.namespace, r.key): (r.value, r.n_puts) for r in store.latest_store_records(puts).collect()}
    assert got == {("author", "ann"): ('[["C", 0.5]]', 3), ("authorknn", "ann"): ('[["D", 0.5]]', 1)}


def test_lookup_shows_first_twenty(spark):
    from datetime import datetime
    value = json.dumps([[f"c{i:02d}", 1.0 - i / 100] for i in range(25)])
    current = spark.createDataFrame(
        [("author", "ann", value, datetime(2025, 1, 1), 1),
         ("subreddit", "empty", "[]", datetime(2025, 1, 1), 1),
         ("subreddit", "bad", '[["x", 0.5', datetime(2025, 1, 1), 1)],
        "namespace string, key string, value string, written_at timestamp, n_puts long")
    requests = spark.createDataFrame(
        [(1, " Author ", "  ANN "), (2, "subreddit", "empty"), (3, "subreddit", "bad"),
         (4, "user", "ann"), (5, None, None)], "request_id long, kind string, query string")
    rows = store.lookup(requests, current).collect()
    by = {}
    for r in rows:
        by.setdefault(r.request_id, []).append(r)
    assert len(by[1]) == 20 and by[1][0].found and sorted(x.position for x in by[1]) == list(range(1, 21))
    assert len(by[2]) == 1 and by[2][0].found and by[2][0].position is None
    assert [x.found for x in by[3]] == [False]
    misses = {r.kind_norm: (r.n_requests, r.n_found) for r in store.lookup_misses(requests, current).collect()}
    assert misses == {"author": (1, 1), "subreddit": (2, 1), "invalid": (2, 0)}


def test_repair_moves_the_latest_valid_list_to_the_lookup_name(spark):
    # Made-up puts under older namespaces, mixed-case keys and with broken lists.
    at = [datetime(2025, 1, day) for day in range(1, 8)]
    puts = spark.createDataFrame([
        ("authorknn", "Ann", '[["A", 0.5]]', at[0]), ("author", "ann ", '[["B", 0.5]]', at[1]),
        ("author", "ann", '[["C", 0.5]] x', at[2]), ("author", "\tBOB", "[]", at[3]),
        ("subredditknn", "Food", '[["D"]]', at[4]), ("other", "Ann", '[["E", 1]]', at[5]),
    ], "namespace string, key string, value string, written_at timestamp")
    once = store.repaired_records(puts)
    got = {(r.namespace, r.key): (r.value, r.n_names) for r in once.collect()}
    assert got == {("author", "ann"): ('[["B", 0.5]]', 3), ("author", "bob"): ("[]", 1),
                   ("subreddit", "food"): (None, 1), ("other", "ann"): ('[["E", 1]]', 1)}
    again = store.repaired_records(once.where("value is not null"))
    assert {(r.namespace, r.key): r.value for r in again.collect()} == {
        name: value for name, (value, _) in got.items() if value}
