"""Tokenizer and stop-word expressions, all JVM-side.

The tokenizer lower-cases the whole text (every Unicode letter), then splits
at every run of characters other than ASCII letters and digits, so
underscores, accented letters, other scripts and punctuation all separate
tokens, and keeps pieces of at least ``min_length`` characters in order and
with repeats.  ``café Straße`` gives ``stra``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = "[^a-z0-9]+"
MIN_TOKEN_LENGTH = 4
# A word can only ever equal a token when it looks like one.
TOKEN_SHAPE = "^[a-z0-9]{4,}$"


def tokenize(text: Column | str, min_length: int = MIN_TOKEN_LENGTH,
             separator: str = TOKEN_SEPARATOR) -> Column:
    """``array<string>`` of tokens; null text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(text), separator),
                    lambda w: F.length(w) >= min_length)


def remove_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens found in ``words`` keeping order and repeats.

    ``words`` must already be lower-case; tokens are lower-case by
    construction.  Catalyst turns the list into a hash set (InSet), so the
    cost per token does not grow with the list.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    if not words:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(list(words)))
