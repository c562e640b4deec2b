"""Finding and cutting passages of benchmark items in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadvec.llm.fm_index import FMIndex
from threadvec.llm.tables import text_slices, utf8
from threadvec.session import ship_package

WINDOW = 10          # words of an item that must appear in a row
SHARD_BYTES = 8 << 20  # text indexed at a time
BLOCK_BYTES = 16 << 20  # benchmark text searched for at a time
BREAK = b"|"         # not a word character, so it can part documents

# A word is a run of digits, ASCII letters (in either case) and non-ASCII characters.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))


class Phrases:
    """The windows of some benchmark items: every ``WINDOW`` words in a row, or all of a shorter item."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}  # from 2, as 1 parts stretches of text
        rows, self.item = [], []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2)
                     for w in (text or "").encode().translate(TO_WORDS).split()]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                rows.append([0] * max(0, window - len(words)) + words[start:start + window])
                self.item.append(item)
        self.windows = np.array(rows, np.int64).reshape(-1, window)
        self.lengths = (self.windows > 0).sum(axis=1)
        self.shortest = int(self.lengths.min()) if rows else 0


def search(texts: list[bytes], phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Word counts of ``texts``, and for those that hold phrases the ``[first, last]`` hit words and the items.

    Words that no phrase has can't be inside an occurrence, so the index
    covers only the stretches between them that are long enough.
    """
    words = b" | ".join(t.translate(TO_WORDS) for t in texts).split()
    number = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
    breaks = np.flatnonzero(np.fromiter(map(BREAK.__eq__, words), bool, len(words))) if len(texts) > 1 else \
        np.zeros(0, np.int64)
    starts = np.concatenate([[0], breaks + 1])
    counts = np.diff(np.concatenate([starts, [len(words) + 1]])) - 1
    edges = np.flatnonzero(np.diff(np.concatenate([[0], number > 0, [0]])))
    first, stop = edges[::2], edges[1::2]
    long_enough = stop - first >= max(1, phrases.shortest)
    covered = np.zeros(len(words) + 1, np.int64)
    covered[first[long_enough]] += 1
    covered[stop[long_enough]] -= 1
    inside = np.cumsum(covered)[:-1] > 0
    inside[stop[long_enough & (stop < len(words))]] = True  # the word after a stretch parts it from the next
    origin = np.flatnonzero(inside)
    if not len(origin) or not len(phrases.windows):
        return counts, {}
    index = FMIndex(np.maximum(number[origin], 1), len(phrases.numbers) + 2)
    phrase, position = index.find(phrases.windows)
    begin = origin[position]
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, begin, 1)
    np.add.at(hit, begin + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0])))
    found: dict[int, tuple[list, set]] = {}
    for a, b in zip(edges[::2], edges[1::2]):
        doc = int(np.searchsorted(starts, a, side="right")) - 1
        found.setdefault(doc, ([], set()))[0].append([int(a - starts[doc]), int(b - 1 - starts[doc])])
    for doc, p in np.unique(np.stack([np.searchsorted(starts, begin, side="right") - 1, phrase]), axis=1).T:
        found[int(doc)][1].add(phrases.item[p])
    return counts, found


def item_blocks(benchmark: DataFrame, max_bytes: int = BLOCK_BYTES) -> list[Phrases]:
    """The benchmark's phrases in blocks of bounded text, for tasks to search one after another."""
    blocks, block, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= max_bytes:
            blocks.append(Phrases(block))
            block, size = [], 0
    return [*blocks, Phrases(block)]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)``: the words of each document that lie in benchmark passages.

    A passage is any ``WINDOW`` words in a row of an item, or a whole shorter
    item.  Each task indexes its documents a few megabytes at a time and
    looks all passages up, so documents are read once and never moved.

    Null and empty texts have no words and no hits; so have items.  Repeated
    rows give repeated results.  Items with equal ids count once.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    blocks = item_blocks(benchmark)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SHARD_BYTES):
            texts = utf8(part.column("text"))
            spans: dict[int, list] = {}
            items: dict[int, set] = {}
            for phrases in blocks:
                counts, found = search(texts, phrases)
                for doc, (hits, names) in found.items():
                    spans.setdefault(doc, []).extend(hits)
                    items.setdefault(doc, set()).update(names - {None})
            hit = [len({w for a, b in spans.get(d, ()) for w in range(a, b + 1)}) for d in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hit, pa.int64()),
                 pa.array([sorted(items.get(d, ())) for d in range(len(texts))], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")


def cut(text: bytes, spans: list) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in sorted(spans):
        if words[first][0] > at or not kept:
            kept.append(text[at:words[first][0]])
        at = max(at, words[last][1])
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other documents stay as they are.

    Texts are searched again after a cut, as its ends may meet in a new
    passage.  A document left without words is dropped; one that had none
    before stays.  All columns are kept, and ``n_chars``, if there is one, follows the text.
    """
    ship_package(docs.sparkSession)
    blocks = item_blocks(benchmark)
    names = docs.columns
    at = names.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SHARD_BYTES):
            texts = utf8(part.column(at))
            changed: dict[int, bytes] = {}
            left = list(range(len(texts)))
            while left:
                now = [changed.get(d, texts[d]) for d in left]
                spans: dict[int, list] = {}
                for phrases in blocks:
                    for doc, (hits, _) in search(now, phrases)[1].items():
                        spans.setdefault(doc, []).extend(hits)
                changed |= {left[d]: cut(now[d], hits) for d, hits in spans.items()}
                left = [left[d] for d in spans]
            if changed:
                column = part.column(at).to_pylist()
                for doc, text in changed.items():
                    column[doc] = text.decode()
                part = part.set_column(at, names[at], pa.array(column, part.schema.field(at).type))
                gone = {d for d, t in changed.items() if not WORD.search(t)}
                part = part.filter(pa.array([d not in gone for d in range(len(texts))]))
            yield part

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in names:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(F.col("text").isNotNull(), F.char_length("text"))
            .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned
