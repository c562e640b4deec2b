"""Phrase mining against plain Python, on small made-up texts with odd rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from threadvec.llm.phrases import find_phrases

SCHEMA = "doc_id long, text string, lang string"


def texts():
    """Made-up sentences with set phrases, all kinds of separators and a very long text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(9)] + ["Éa", "ÉA", "b c", "x-y", "the", "The", "THE"]
    fixed = ["New York City", "kick the bucket", "the end", "w1 w1 w1 w1"]
    rows = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.choice([0, 1, 5, 60]))]
        rows.append((i, "".join(p + rng.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\r\n", "!\x0b", " ? "]) for p in parts), rng.choice(["en", "de", None])))
    return rows + [(900, None, "en"), (901, "", None), (902, " . ", "fr"), (903, "again and " * 20_000, "fr"), (903, "a b", "und")]


def expected(rows, top=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= 10:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((10 ** 6 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((lang, score, a, words, left, right))
    around = Counter()
    for lang, _, a, words, *_ in found:
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                around[(lang, *part)] = max(around[(lang, *part)], a)
    rows = []
    for lang in totals:
        kept = sorted((-score, -a, " ".join(words).encode(), left, right) for l, score, a, words, left, right in found
                      if l == lang and 100 * around[(lang, *words)] < 50 * a)
        rows += [(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
                 for i, (score, a, phrase, left, right) in enumerate(kept[:top])]
    return sorted(rows)


def test_phrases_equal_a_plain_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("words", "n", "a", "word", "phrase")}).repartition(5)
    got = [tuple(r) for r in find_phrases(docs).collect()]
    assert len(got) > 50 and sorted(got) == expected(rows)
    assert sorted(tuple(r) for r in find_phrases(docs, top=5).collect()) == expected(rows, top=5)


def test_no_phrases_in_nothing(spark):
    assert find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_phrases(spark.createDataFrame([(1, None, None), (2, "a b", "en")], SCHEMA)).count() == 0
