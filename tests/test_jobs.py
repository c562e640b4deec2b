"""Written jobs: ingest reruns and restarts, incremental profiles, publishing, plans."""

import json

from threadvec.plans import queries


def test_scan_filter_reaches_parquet(spark, small_dir):
    plan = queries.scan_comment_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(subreddit), IsNotNull(created_utc), EqualTo(subreddit" in plan


def test_search_plan_has_no_row_udf(spark, small_dir):
    plan = queries.recommend_for_authors(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_hot_community_is_counted_exactly(spark):
    from threadvec.operators import activity
    # A made-up table where one community holds a third of all rows.
    rows = [(f"u{i}", "Hot" if i % 3 == 0 else f"c{i % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "author string, subreddit string").repartition(8)
    counts = {r.community: r.n_comments for r in activity.community_counts(df).collect()}
    assert counts["Hot"] == 1000 and sum(counts.values()) == 3000
    ranked = activity.community_activity(df).orderBy("rank").collect()
    assert ranked[0].community == "Hot" and [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pairs_is_a_top_n_not_a_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(queries.top_pairs(spark, small_dir))


def test_inactive_communities_are_removed_by_an_anti_join(spark, small_dir):
    plan = _plan(queries.active_community_profiles(spark, small_dir))
    assert "LeftAnti" in plan and "NOT IN" not in plan.upper().replace("NOTIN", "")


def test_word_table_join_is_broadcast(spark, small_dir):
    plan = _plan(queries.comment_vectors(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_scan_range_does_not_depend_on_session_time_zone(spark, small_dir):
    utc = sorted(r.id for r in queries.scan_comment_table(spark, small_dir).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(r.id for r in queries.scan_comment_table(spark, small_dir).collect())
        from threadvec.streaming.jobs import utc_day
        from datetime import datetime, timezone
        df = spark.createDataFrame([(datetime(2025, 3, 1, 2, 30, tzinfo=timezone.utc),)], "t timestamp")
        assert str(df.select(utc_day("t").alias("d")).first().d) == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted


def test_stop_words_lose_any_white_space_around_them(spark):
    from threadvec.sources.stopwords import stop_word_list
    lines = spark.createDataFrame([("\tAbout \r",), (" about",), ("\n",), (None,)], "word string")
    assert stop_word_list(lines) == ["about"]
