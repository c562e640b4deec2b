"""Dump parsing against a brute-force reading with Python's json module."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from threadvec.sources import dump, tables


def _reason(line):
    if not line.strip():
        return "empty"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    if not isinstance(obj.get("id"), str):
        return "no_id"
    return None


def _raw_number(line, key):
    obj = json.loads(line, parse_float=str, parse_int=str)
    return obj.get(key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bad_lines_match_python_json(spark, data_root, folder):
    lines = tables.comment_dump(spark, os.path.join(data_root, folder))
    expected = {(r.dump_file, r.line_no): _reason(r.line) for r in lines.collect()}
    expected = {k: v for k, v in expected.items() if v}
    got = {(r.dump_file, r.line_no): r.reason for r in dump.bad_lines(lines).collect()}
    assert got == expected


def test_synthetic_bad_lines(spark):
    # Made-up dump lines covering every reason.
    rows = [("f", 1, '{"id": "a1", "score": "7", "created_utc": "1743482199", "edited": 1743569063.0}'),
            ("f", 2, ""), ("f", 3, "   "), ("f", 4, '{"id": "x"'), ("f", 5, "null"),
            ("f", 6, "[1, 2, 3]"), ("f", 7, '"text"'), ("f", 8, "{}"), ("f", 9, '{"id": 5}'),
            ("f", 10, '{"id": null}')]
    df = spark.createDataFrame([(f, n, l, datetime(2025, 4, 1)) for f, n, l in rows],
                               "dump_file string, line_no long, line string, received_at timestamp")
    got = {r.line_no: r.reason for r in dump.bad_lines(df).collect()}
    assert got == {2: "empty", 3: "empty", 4: "malformed", 5: "not_object", 6: "not_object",
                   7: "not_object", 8: "no_id", 9: "no_id", 10: "no_id"}
    row = dump.convert(df).collect()[0]
    assert (row.id, row.score, row.edited) == ("a1", 7, "1743569063.0")
    assert row.created_utc.replace(tzinfo=timezone.utc).timestamp() == 1743482199


def test_lines_are_one_value_and_strictly_typed(spark):
    # Made-up lines: text after the value, two values, a repeated field, odd types, a nested field of the same name.
    rows = ['{"id": "a"} trailing', '{"id": "a"} {"id": "b"}', '{"id": "a"}, {"id": "b"}', '{"id": "a"}],[{"id": "b"}',
            '{"id": "a", "id": "b"}', '{"id": "c", "score": true, "created_utc": true, "gilded": "5.0"}',
            '{"id": "d", "media": {"edited": 5}, "edited": 7.0, "score": "many", "created_utc": "1743482199.5"}']
    df = spark.createDataFrame([("f", n, line, datetime(2025, 4, 1)) for n, line in enumerate(rows)], dump.DUMP_SCHEMA)
    assert {r.line_no: r.reason for r in dump.bad_lines(df).collect()} == dict.fromkeys(range(4), "malformed")
    b, c, d = sorted(dump.convert(df).collect(), key=lambda r: r.id)
    assert (b.id, c.score, c.created_utc, c.gilded) == ("b", None, None, 5)
    assert (d.edited, d.score, d.created_utc.microsecond) == ("7.0", None, 500000)


def test_conversion_matches_python_json(spark, small_dir):
    lines = tables.comment_dump(spark, small_dir)
    got = {(r.source_file, r.id, r.body): r for r in dump.convert(lines).collect()}
    n = 0
    for r in lines.collect():
        if _reason(r.line):
            continue
        obj = json.loads(r.line)
        row = got[(r.dump_file, obj["id"], obj.get("body"))]
        assert row.author == obj.get("author")
        score = obj.get("score")
        assert row.score == (int(score) if score is not None else None)
        edited = _raw_number(r.line, "edited")
        assert row.edited == (edited if isinstance(edited, str) else json.dumps(edited))
        created = int(obj["created_utc"])
        assert row.created_utc.replace(tzinfo=timezone.utc).timestamp() == created
        n += 1
    assert n > 0


def test_schema_drift_and_inference(spark, small_dir):
    lines = tables.comment_dump(spark, small_dir)
    kinds = {}
    for r in lines.collect():
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        raw = json.loads(r.line, parse_float=lambda s: ("number", s), parse_int=lambda s: ("integer", s))
        for key, value in raw.items():
            if isinstance(value, tuple):
                t = value[0]
            elif isinstance(value, bool):
                t = "boolean"
            elif value is None:
                t = "null"
            elif isinstance(value, str):
                t = "string"
            elif isinstance(value, dict):
                t = "object"
            else:
                t = "array"
            kinds[(r.dump_file, key, t)] = kinds.get((r.dump_file, key, t), 0) + 1
    got = {(r.dump_file, r.field, r.json_type): r.n_lines for r in dump.schema_drift(lines).collect()}
    assert got == kinds
    inferred = {r.field: r.sql_type for r in dump.infer_schema(lines).collect()}
    assert inferred["created_utc"] == "string"
    assert inferred["retrieved_on"] == "bigint"


def test_times_outside_the_calendar_are_null(spark):
    values = ["0", "1735689600.5", "-62135596800", "253402300799", "253402300800", "50000000000000", "-1e300", '"1e400"', '"7"', "1e15"]
    lines = [("f", i, f'{{"id": "a{i}", "created_utc": {v}, "retrieved_on": {v}}}', None) for i, v in enumerate(values)]
    rows = dump.convert(spark.createDataFrame(lines, "dump_file string, line_no long, line string, received_at timestamp"))
    got = rows.select("id", F.unix_micros("created_utc").alias("t"), F.unix_micros("retrieved_on").alias("r")).collect()
    assert all(r.t == r.r for r in got)
    assert [r.t for r in sorted(got)] == [0, 1735689600500000, -62135596800 * 10**6, 253402300799 * 10**6, None, None, None, None,
                                          7000000, None]
