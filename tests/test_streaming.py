"""Streaming jobs on small made-up arrivals."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from threadvec.sources import dump
from threadvec.streaming import jobs


def test_a_line_from_the_future_makes_no_later_line_late(spark, scratch):
    start = datetime(2025, 4, 1, 12)
    day = timedelta(days=1)
    # (hours of arrival, id, age in days): one dated a month ahead, repeats, and one too late
    arrivals = [(0, "a", 0.1), (1, "future", -30), (2, "b", 0.2), (3, "c", 1.9), (4, "a", 0.1 + 4 / 24), (5, "late", 2.1),
                (60, "d", 0.5), (61, "future", -30 + 60 / 24), (62, "e", 1.5), (200, "f", 0)]
    for i, (hours, name, age) in enumerate(arrivals):
        received = start + timedelta(hours=hours)
        created = (received - age * day - datetime(1970, 1, 1)).total_seconds()
        line = json.dumps({"id": name, "subreddit": "s", "created_utc": created})
        spark.createDataFrame([("f", i, line, received)], dump.DUMP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(dump.DUMP_SCHEMA).parquet(f"{scratch}/in")
        jobs.run_daily_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    counts = {r.day: r.n_comments for r in jobs.latest_counts(spark, f"{scratch}/out").collect()}
    assert counts == {date(2025, 4, 1): 2, date(2025, 3, 30): 1, date(2025, 5, 1): 1, date(2025, 4, 3): 1, date(2025, 4, 2): 1,
                      date(2025, 4, 9): 1}


def test_crossings_match_a_plain_count(spark):
    import random
    from datetime import datetime, timedelta
    rng, start = random.Random(1), datetime(2025, 4, 1)
    rows = [(rng.choice("aaaaaaabc"), start + timedelta(seconds=rng.randrange(400))) for _ in range(300)] + [("new", start)]
    known = {"a": 3, "b": 40, "unseen": 1}
    max_count, expected = 20, {}
    for name in {name for name, _ in rows}:
        times, before = sorted(at for n, at in rows if n == name), known.get(name, 0)
        place = max_count - before  # of the comment that exceeds the bound
        expected[name] = (len(times), before, times[place] if 0 <= place < len(times) else None)
    got = jobs.crossings(spark.createDataFrame(rows, "community string, received_at timestamp"),
                         spark.createDataFrame(list(known.items()), "community string, before long"), max_count)
    assert {r.community: (r.added, r.before, r.crossed_at) for r in got.collect()} == expected
    assert expected["a"][2] and expected["c"][2] and not expected["b"][2] and not expected["new"][2]


def test_filters_on_parsed_fields_do_not_parse_lines_again(spark):
    rows = dump.parsed(spark.createDataFrame([("f", 1, '{"id": "a", "created_utc": 5}', datetime(2025, 4, 1))], dump.DUMP_SCHEMA))
    created = rows.where("reason is null").select(dump.epoch_time(F.col("_v"), "created_utc").alias("created"), "received_at")
    late = created.where("created is not null and received_at > created + interval 48 hours")
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert late.count() == 1 and 1 <= plan.lower().count("parse_json") + plan.count("parseJson") <= 6
