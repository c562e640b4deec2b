"""Lines that repeat an earlier line of the corpus, exactly or but for a few edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.llm.tables import probably_in, written

MAX_EDITS = 2
BLOCK_LINES = 200  # lines compared at a time with one other line


def segment_keys(line: Column, max_edits: int = MAX_EDITS) -> Column:
    """Hashes of which two lines share one if they differ by at most ``max_edits`` edits.

    A line is cut into one segment more than there may be edits, so one of them
    recurs unchanged in any line that close.  The longer line looks
    for each segment of every possible length of the shorter one, only where it can stand.
    Where the shorter one would be too short for that many segments, the key is null.
    """
    length, parts = F.char_length(line), max_edits + 1
    keys = []
    for less in range(max_edits + 1):
        other = length - less
        short = F.floor(other / parts).cast("int")
        n_short = parts - other % parts  # the last segments are one longer
        for k in range(parts):
            size = short + (F.lit(k) >= n_short).cast("int")
            start = short * k + F.greatest(F.lit(k) - n_short, F.lit(0)) + 1
            for shift in range(max(-k, less - (max_edits - k)), min(k, less + max_edits - k) + 1):
                keys.append(F.when(short > 0, F.xxhash64(other, F.lit(k), F.substring(line, start + shift, size))))
    return F.array(*keys)


def letter_parity(line: Column) -> Column:
    """64 bits that tell for each letter, by code point modulo 64, whether the line has an odd number of it.

    One edit changes at most two bits, which rules most pairs out before their distance is computed.
    """
    return F.aggregate(F.regexp_extract_all(line, F.lit("(?s)."), F.lit(0)), F.lit(0).cast("long"), lambda bits, letter:
                       bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)))


def _texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, a, b)`` for every line; ``a`` and ``b`` identify a text that is not blank."""
    filled = F.col("line").rlike(r"(?U)\S")
    return (docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("a", F.when(filled, F.xxhash64("line")))
            .withColumn("b", F.when(filled, F.hash("line"))))


def _near_earlier(docs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """``(a)``: texts of lines that differ by 1 to ``max_edits`` edits from a line that occurs earlier."""
    keyed = lines.select("a", F.explode("keys").alias("key")).where(F.col("key").isNotNull())
    shared = written(keyed.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high"))
                     .where(F.col("low") != F.col("high")).select("key"), "shared-segments")
    members = written(probably_in(keyed, "key", shared).distinct().join(shared, "key"), "segment-members")
    texts = written(probably_in(_texts(docs).where(F.col("a").isNotNull()), "a", members.select("a")).groupBy("a")
                    .agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.min("line").alias("line"))
                    .withColumn("parity", letter_parity(F.col("line"))), "segment-lines")
    sizes = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).cast("int").alias("blocks"))
    full = members.join(texts, "a")
    blocks = (full.join(sizes, "key").groupBy("key", F.pmod(F.hash("a"), F.col("blocks")).alias("block"))
              .agg(F.collect_list(F.struct("first", "line", "parity")).alias("others")))
    close = F.exists("others", lambda o: (F.bit_count(o["parity"].bitwiseXOR(F.col("parity"))) <= 2 * max_edits)
                     & (o["first"] < F.col("first"))
                     & (F.levenshtein(F.col("line"), o["line"], max_edits) >= 0))
    return full.join(blocks, "key").where(close).select("a").distinct()


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(doc_id, n_lines, repeated)``: the numbers (from 0) of each document's lines that occur earlier.

    Lines are in order of ``doc_id`` and line number.  A line is repeated if
    an earlier one equals it or turns into it by at most ``max_edits`` inserted, deleted or
    replaced characters.  So the first of every group of like lines stays.  Edits could turn a
    line of at most ``max_edits`` characters into any other as short, so such a line is
    repeated only if an earlier one equals it.  Blank lines never count as repeated.

    Lines that share a segment meet in blocks of bounded size; each looks for
    an earlier like line there, and no pair of lines becomes a row.

    A null text has no lines, an empty one has one.  Rows with equal ids count
    as one document with the lines of all of them.  Other columns are ignored.
    """
    keys = F.when(F.col("a").isNotNull() & (F.char_length("line") > max_edits), segment_keys(F.col("line"), max_edits))
    lines = written(_texts(docs).select("doc_id", "line_no", "a", "b", keys.alias("keys")), "lines")
    near = _near_earlier(docs, lines, max_edits).withColumn("near", F.lit(True))
    numbered = lines.where(F.col("a").isNotNull()).select("doc_id", "line_no", "a", "b")
    texts = numbered.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    known = written(texts.join(near, "a", "left").where((F.col("n") > 1) | F.col("near")), "repeated-texts")
    found = (probably_in(numbered, "a", known.select("a")).join(known, ["a", "b"])
             .where(F.col("near") | (F.struct("doc_id", "line_no") != F.col("first")))
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("repeated")))
    sizes = lines.groupBy("doc_id").agg(F.count("line_no").alias("n_lines"))
    return (sizes.join(found, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(text: Column, repeated: Column) -> Column:
    """``text`` without the lines whose numbers are in ``repeated``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains(repeated, k)), "\n")
