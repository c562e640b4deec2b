"""The corpus pipeline on the small sample tables."""

from collections import Counter

import corpus_pipeline
from threadvec.llm.tables import documents


def test_stages_keep_columns_and_end_in_shards(spark, small_dir):
    before = documents(spark, small_dir)
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*before.columns, "shard", "slot"]
    assert 0 < out.count() and {r.shard for r in out.select("shard").distinct().collect()} <= set(range(8))


def test_stages_run_on_an_empty_table(spark, small_dir):
    docs = documents(spark, small_dir).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_texts_in_an_unknown_script_are_dropped(spark, small_dir):
    rows = [(1, "the dog and the fox", "en"), (2, "der hund und der fuchs", "de"), (3, "собака и лиса", None),
            (4, "the fox", None), (5, "12 !", None), (6, None, None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_mix_counts_repeated_rows_and_missing_ids_one_by_one(spark, small_dir):
    schema = "doc_id long, text string, source string, copies int, number string"
    rows = [(i, "one two three", "a", None, "x") for i in range(40)]
    rows += [(7, "one two three", "a", None, "x")] * 10 + [(None, "four five", "b", 1, None)] * 30
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, schema), small_dir)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "number"]
    taken = Counter(r.source for r in mixed.collect())
    # 210 words in all, shared 5 : 2, as 150 and 60
    assert abs(taken["a"] - 50) <= 1 and abs(taken["b"] - 30) <= 1
