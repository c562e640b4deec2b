"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadvec.llm.tables import text_slices
from threadvec.session import ship_package

PROFILE_SIZE = 400   # most frequent n-grams kept of a text and of a language
ORDERS = (1, 2, 3)   # letters per n-gram
SLICE_BYTES = 4 << 20
UNDETERMINED = "und"
CODE_BITS = 21       # a code point; three of them fit an integer
SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of ``text`` in ascending order, and their counts.

    Letters are lower-cased; whatever stands between words counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate([[SPACE], np.where(letter, codes, SPACE), [SPACE]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
    grams, joined = [codes[codes != SPACE]], codes
    for order in ORDERS[1:]:
        joined = (joined[:-1] << CODE_BITS) | codes[order - 1:]
        grams.append(joined)
    ordered = np.sort(np.concatenate(grams))
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.diff(first, append=len(ordered))


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``(lang, gram, rank)``: the ``size`` most frequent n-grams per language of ``labelled (text, lang)``.

    All rows with a language are counted.  Each task sums up its own counts first.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, "text", SLICE_BYTES):
            found: dict[str, list] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                found.setdefault(lang, [sums[lang]] if lang in sums else []).append(ngrams(text))
            for lang, counted in found.items():
                grams, place = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([n for _, n in counted]), len(grams))
                sums[lang] = grams, counts.astype(np.int64)
        for lang, (grams, counts) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], ["lang", "gram", "n"])

    counts = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < size).select("lang", "gram", "rank"))


def identify_languages(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs``' columns ``keep`` with ``lang_pred`` and ``score`` for every row.

    The n-grams of a text are ranked by frequency; its distance to a language is
    the sum of how far each is from its rank in the language's profile, with
    ``size`` for those it lacks.  The nearest language wins, the first by name
    on a tie.  ``score`` is 1 for a text that ranks its n-grams exactly as the profile
    does and 0 for one that shares none.

    A null text, and one without letters, is ``und`` with score 0; so is every
    text if there are no profiles.  The profiles are a few hundred rows per language.
    """
    ship_package(docs.sparkSession)
    rows = profiles.collect()
    names = sorted({r.lang for r in rows})
    grams = np.array(sorted({r.gram for r in rows}), np.int64)
    ranks = np.full((len(grams) + 1, len(names)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), names.index(r.lang)] = r.rank

    def predict(text: str | None) -> tuple[str, float]:
        found, counts = ngrams(text)
        if not len(found) or not names:
            return UNDETERMINED, 0.0
        top = found[np.argsort(-counts, kind="stable")[:size]]
        place = np.searchsorted(grams, top)
        place[grams[np.minimum(place, len(grams) - 1)] != top] = len(grams)
        theirs = ranks[place]
        off = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return names[best], 1 - float(off[best]) / (size * len(top))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", SLICE_BYTES):
            found = [predict(t) for t in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in range(len(keep))), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*keep, "lang_pred", "score"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(scan, schema)
