"""The stop-word file: one word per line, possibly dirty.

Lines are trimmed and lower-cased; blank lines drop out and copies merge.
The cleaned list is usually small, so it is gathered once (behind a size
check) and compiled into the tokenizer expressions.  Longer lists stay a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.functions.text import TOKEN_SHAPE
from threadvec.operators.profiles_view import strip_space

MAX_STOP_WORDS = 100_000


def clean_stop_words(lines: DataFrame, column: str = "word") -> DataFrame:
    """``(word, can_match)``: distinct cleaned words and whether a token can equal them."""
    word = F.lower(strip_space(column))
    return (lines.select(word.alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != ""))
            .distinct()
            .withColumn("can_match", F.col("word").rlike(TOKEN_SHAPE)))


def stop_word_list(lines: DataFrame, column: str = "word", only_matching: bool = True,
                   most: int = MAX_STOP_WORDS) -> list[str] | DataFrame:
    """The cleaned words as a sorted Python list, for use inside expressions.

    Words that can never equal a token are left out by default; they could
    not remove anything.  More than ``most`` words stay a table ``(word)``,
    which removes them by a join.
    """
    cleaned = clean_stop_words(lines, column)
    if only_matching:
        cleaned = cleaned.where("can_match")
    words = cleaned.select("word")
    rows = words.limit(most + 1).collect()
    return words if len(rows) > most else sorted(r.word for r in rows)
