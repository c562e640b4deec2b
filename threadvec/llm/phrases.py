"""Phrases whose words occur together more often than apart.

The words of every text are written once as a relation of occurrences, sorted by
place.  Occurrences of longer phrases come from merging it with itself at
neighbouring places, after dropping what cannot belong to a frequent phrase.  As all
places of a text lie in one row, the merge needs no shuffle; only counts are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import numbered, written
from threadvec.session import ship_package

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
BREAKS = ",;:!?\n\x0b\x0c\r"  # these and the full stop end a piece
MARK = "."  # stands for the end of a piece among the words
MAP_BITS = 27
MAP_PAGE = 1 << 15  # bits in one row of a bitmap


def occurrences(docs: DataFrame) -> DataFrame:
    """``(lang, words)``: the lower-case words of every text in order, with a mark where a piece ends."""
    text = F.translate("text", ascii_uppercase + BREAKS + "\t", ascii_lowercase + MARK * len(BREAKS) + " ")
    words = F.array_remove(F.split(F.replace(text, F.lit(MARK), F.lit(f" {MARK} ")), " +"), "")
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), words.alias("words")).where(F.size("words") > 0)


def word_number(lang: Column, word: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), lang, word)


def vocabulary(relation: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """``(lang, word, n, number)`` of every word, and the seed of the numbers.

    Another seed is taken if two words that could count as frequent together get the same number.
    """
    counts = written(relation.select("lang", F.explode("words").alias("word")).where(F.col("word") != MARK)
                     .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "words")
    for seed in count():
        words = counts.withColumn("number", word_number(F.col("lang"), F.col("word"), seed))
        shared = words.groupBy("number").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
        if shared.where((F.col("n") >= min_count) & ((F.col("words") > 1) | (F.col("number") == 0))).isEmpty():
            return words, seed


def _bitmap(phrases: DataFrame, columns: list[str]) -> np.ndarray:
    """A bitmap of fixed size (16 MB) with the places of all ``phrases`` set, see :func:`_known`."""
    mixed = reduce(lambda h, c: F.shiftright(h, 5).bitwiseXOR(F.col(c)), columns[1:], F.col(columns[0]))
    place = mixed.bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in rows:
        start = (row.page - 1) * MAP_PAGE // 8
        bitmap[start:start + MAP_PAGE // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _known(bitmap: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Which phrases may be among those of the bitmap: all that are, and few others."""
    place = reduce(lambda h, w: (h >> 5) ^ w, words) & ((1 << MAP_BITS) - 1)
    return (bitmap[place >> 3] >> (place & 7)) & 1 == 1


def extended(numbers: DataFrame, frequent: list) -> DataFrame:
    """One row ``(w0, w1, ...)`` for each occurrence of a phrase one word longer than the last of ``frequent``.

    ``frequent`` holds a broadcast bitmap for every shorter length.  From one length to the next,
    occurrences outside the bitmap go, and those at neighbouring places are joined.
    """
    columns = [f"w{i}" for i in range(len(frequent) + 1)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("numbers")
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            # Between two texts one place stays free, so that nothing is joined across them.
            place = np.arange(len(flat)) + pc.list_parent_indices(lists).to_numpy()
            inside = flat != 0
            place, words = place[inside], [flat[inside]]
            for bitmap in frequent:
                known = _known(bitmap.value, words)
                place, words = place[known], [w[known] for w in words]
                next_to = np.flatnonzero(np.diff(place) == 1)
                place, words = place[next_to], [*(w[next_to] for w in words), words[-1][next_to + 1]]
            yield pa.RecordBatch.from_arrays([pa.array(w) for w in words], columns)

    return numbers.mapInArrow(join, ", ".join(f"{c} bigint" for c in columns))


def frequent_phrases(numbers: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``(phrase, n)`` of all phrases of up to ``max_words`` word numbers that occur ``min_count`` times."""
    spark = numbers.sparkSession
    found = words.where(F.col("n") >= min_count).select(F.col("number").alias("w0"), "n")
    levels, bitmaps = [found], []
    for size in range(2, max_words + 1):
        bitmaps.append(spark.sparkContext.broadcast(_bitmap(found, found.columns[:-1])))
        rows = extended(numbers, bitmaps)
        found = written(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "phrases")
        levels.append(found)
    return written(reduce(DataFrame.union, [f.select(F.array(*f.columns[:-1]).alias("phrase"), "n") for f in levels]), "phrases")


def scored(frequent: DataFrame) -> DataFrame:
    """``(phrase, a, l, r, score)`` of the phrases of two words or more, each cut where it scores lowest."""
    cuts = frequent.where(F.size("phrase") > 1).select(
        "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("cut")).alias("first"),
                       F.slice("phrase", F.col("cut") + 1, F.size("phrase")).alias("rest"))
    cuts = (cuts.join(frequent.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
            .join(frequent.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest"))
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")).select(
        "phrase", "a", "low.l", "low.r", "low.score")


def covered(frequent: DataFrame) -> DataFrame:
    """``(phrase, longest)``: how often the most frequent longer phrase around a phrase occurs."""
    size = F.size("phrase")
    parts = frequent.where(size > 2).select("n", "phrase", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    parts = parts.select("n", "phrase", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
    return parts.groupBy(F.slice("phrase", F.col("at"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longest"))


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 covered_percent: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of every language.

    A phrase has two to ``max_words`` words in a row within a piece of text and occurs ``a``
    times, at least ``min_count``.  It is cut in two parts, which occur ``l`` and ``r`` times;
    ``score`` is a million times ``a * a / (l * r)``, rounded down, for the cut that gives the
    lowest.  ``n`` counts the words of the language.  A phrase is left out if a longer one around
    it occurs at least ``covered_percent`` as often.  Ranks go by score, then ``a``, then the phrase.

    Null and empty texts have no words; a null language is ``und``.  Repeated rows
    count each time, and an empty table gives no phrases.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    relation = written(occurrences(docs), "occurrences")
    words, seed = vocabulary(relation, min_count)
    number = F.transform("words", lambda w: F.when(w == MARK, F.lit(0).cast("long")).otherwise(word_number(F.col("lang"), w, seed)))
    frequent = frequent_phrases(relation.select(number.alias("numbers")), words, min_count, max_words)
    kept = (scored(frequent).join(covered(frequent), "phrase", "left")
            .where(F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True))).drop("longest"))
    spelled = (kept.select("*", F.posexplode("phrase").alias("at", "number"))
               .join(words.where(F.col("n") >= min_count).select("number", "lang", "word"), "number")
               .groupBy("phrase", "a", "l", "r", "score", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score"))
    ranked = numbered(spelled, [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], within="lang")
    totals = words.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n"))
    return (ranked.where(F.col("position") < top).join(totals, F.col("lang") == F.col("_lang"))
            .select("lang", (F.col("position") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score"))
