from threadvec.functions.text import tokenize
from threadvec.sources.stopwords import clean_stop_words, stop_word_list

CASES = [
    ("Spark_SQL isn't JUST fast; 2024 rocks rocks", ["spark", "just", "fast", "2024", "rocks", "rocks"]),
    ("café naïve Straße überall", ["stra", "berall"]),
    ("https://www.example.com/some_page", ["https", "example", "some", "page"]),
    ("fish &amp; chips &quot;", ["fish", "chips", "quot"]),
    ("[removed]", ["removed"]),
    ("", []),
    ("Data_SET isn't JUST fast", ["data", "just", "fast"]),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, body string")
    got = {r.i: r.t for r in df.select("i", tokenize("body").alias("t")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected


def test_null_text_gives_null_tokens(spark):
    df = spark.createDataFrame([(None,)], "body string")
    assert df.select(tokenize("body").alias("t")).collect()[0].t is None


def test_stop_word_cleaning(spark):
    lines = spark.createDataFrame(
        [("the",), ("  About ",), ("about",), ("",), ("   ",), ("# comment",), ("don't",),
         ("WITH",), ("with",)], "word string")
    cleaned = {r.word: r.can_match for r in clean_stop_words(lines).collect()}
    assert cleaned == {"the": False, "about": True, "# comment": False, "don't": False,
                       "with": True}
    assert stop_word_list(lines) == ["about", "with"]


def test_stop_word_removal_keeps_order_and_repeats(spark):
    from threadvec.operators.cleaning import with_filtered_tokens
    df = spark.createDataFrame([("pasta about pasta ABOUT table",)], "body string")
    row = with_filtered_tokens(df, ["about"]).collect()[0]
    assert row.filtered == ["pasta", "pasta", "table"]
    assert row.n_removed == 2


def test_a_long_stop_word_list_removes_the_same_words(spark, small_dir):
    from threadvec.operators.cleaning import with_filtered_tokens
    from threadvec.sources import tables
    rows = tables.comment_log(spark, small_dir, ["id", "body"])
    common = stop_word_list(tables.stop_words(spark, small_dir))
    lines = (spark.range(200_000).selectExpr("concat('made', id) AS word")
             .union(spark.createDataFrame([(w,) for w in common], "word string")).union(rows.selectExpr("substring(body, 1, 6)")))
    table = stop_word_list(lines)
    assert not isinstance(table, list) and table.count() > 200_000
    short = stop_word_list(lines.where("word NOT LIKE 'made%'"))
    assert isinstance(short, list) and set(common) < set(short)
    by_join, by_list = (sorted(map(tuple, with_filtered_tokens(rows, words).collect()), key=repr) for words in (table, short))
    assert by_join == by_list and any(r[-1] for r in by_list)
