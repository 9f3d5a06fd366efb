"""Find and remove benchmark passages in training text.

The benchmark's windows of ``window`` words are hashed and sent to every task;
each text is scanned once with rolling windows, and a hash hit counts only
after its words are compared.  The set sent at once is bounded by
``max_windows``: a larger benchmark is scanned for in several passes, so the
result is whole whatever its size.

Defined results: a missing text, or one without words, holds no passage; an
item of fewer words than the window is one window; an item without words or
without an id is never found; repeated items are found once per id; other
columns of the documents are kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.hashing import LETTERS, Words, hashed_words, windows
from touchline.llm.storage import stored

PASSAGES = "array<struct<first_word:int,end_word:int,item_id:string>>"
PLACES = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("item_id", pa.string())]))
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SIEVE_BITS = np.uint64((1 << 22) - 1)


def _phrase(words: Words, first: int, length: int) -> bytes:
    """The ``length`` words from ``first`` on, in lower case and with single spaces."""
    end = words.starts[first + length] if first + length < len(words.starts) else len(words.data)
    piece = words.data[words.starts[first] : end]
    return b" ".join(np.where(LETTERS[piece] != 0, piece, 32).astype(np.uint8).tobytes().lower().split())


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct (length, hash, phrase, item_id) windows of the items' texts."""
    names, types = ["length", "hash", "phrase", "item_id"], [pa.int32(), pa.int64(), pa.binary(), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch["item_id"].to_pylist(), []
            for words in hashed_words(batch["text"], LETTERS):
                for row, a, b in zip(words.rows, words.first[:-1], words.first[1:], strict=True):
                    length = int(min(window, b - a))
                    hashes = windows(words.hashes[a:b], length).view(np.int64) if length else []
                    rows += [(length, int(h), _phrase(words, a + i, length), items[row]) for i, h in enumerate(hashes)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.where("item_id is not null").mapInArrow(cut, "length int, hash long, phrase binary, item_id string").distinct()


def _passes(benchmark: DataFrame, window: int, max_windows: int) -> list[DataFrame]:
    """The benchmark's windows in parts of about ``max_windows``, each searched in a pass of its own."""
    grams = benchmark_windows(benchmark, window)
    passes = max(1, -(-grams.count() // max_windows))
    return [grams.where(F.pmod(F.xxhash64("hash"), F.lit(passes)) == part) for part in range(passes)]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_windows: int = 200_000) -> DataFrame:
    """Add ``word_count`` and ``passages``: each place where a benchmark window occurs in ``text``.

    Columns of these names are replaced.
    """
    found = None
    for grams in _passes(benchmark, window, max_windows):
        scan = _scan(documents.sparkSession, grams.collect())(F.col("text"))
        if found is None:
            found = documents.withColumn("passages", scan)
            found = found.withColumns({"word_count": F.col("passages.word_count"), "passages": F.col("passages.passages")})
        else:
            # Stored between passes, so that only one part of the windows is held at a time.
            found = stored(found, "passages").withColumn("passages", F.concat("passages", scan["passages"]))
    return found


def _scan(spark: SparkSession, grams: list) -> Callable[[Column], Column]:
    """A function that gives the number of words in a text and the places of the windows ``grams`` in it."""
    known: dict[tuple[int, int], list[tuple[bytes, str]]] = {}
    for g in grams:
        known.setdefault((g.length, g.hash), []).append((bytes(g.phrase), g.item_id))
    shared = spark.sparkContext.broadcast(known)

    def matches(words: Words, length: int, sieve: np.ndarray) -> Iterator[tuple[int, dict]]:
        hashes = windows(words.hashes, length)
        for i in np.flatnonzero(sieve[hashes & SIEVE_BITS]):
            items = shared.value.get((length, int(hashes[i].view(np.int64))))
            row = int(np.searchsorted(words.first, i, "right")) - 1
            if items and i + length <= words.first[row + 1]:
                phrase, at = _phrase(words, i, length), int(i - words.first[row])
                for text, item in items:
                    if text == phrase:
                        yield words.rows[row], {"first_word": at, "end_word": at + length, "item_id": item}

    @F.arrow_udf(f"struct<word_count: long, passages: {PASSAGES}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A table of hash bits turns nearly all windows of a text away without a search.
        sieves: dict[int, np.ndarray] = {}
        for length, h in shared.value:
            sieves.setdefault(length, np.zeros(int(SIEVE_BITS) + 1, bool))[h & int(SIEVE_BITS)] = True
        for texts in batches:
            counts, passages = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
            for words in hashed_words(texts, LETTERS):
                counts[words.rows.start : words.rows.stop] = np.diff(words.first)
                for length, sieve in sieves.items():
                    for row, place in matches(words, length, sieve):
                        passages[row].append(place)
            yield pa.StructArray.from_arrays([pa.array(counts), pa.array(passages, PLACES)], ["word_count", "passages"])

    return scan


def summarise_passages(found: DataFrame) -> DataFrame:
    """Add ``hit_words``, the words inside any passage, and ``items``, the sorted ids of the items found."""
    places = F.flatten(F.transform("passages", lambda p: F.sequence(p["first_word"], p["end_word"] - 1)))
    return found.withColumns(
        {
            "hit_words": F.size(F.array_distinct(places)).cast("long"),
            "items": F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"]))),
        }
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_windows: int = 200_000) -> DataFrame:
    """Documents that hold no benchmark passage, with all their columns as they were."""
    for n, grams in enumerate(_passes(benchmark, window, max_windows)):
        kept = stored(documents, "clean-documents") if n else documents
        documents = kept.where(F.size(_scan(documents.sparkSession, grams.collect())(F.col("text"))["passages"]) == 0)
    return documents


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All documents, with the words of benchmark passages cut out of ``text`` and the rest left as it was."""
    @F.pandas_udf("string")
    def cut(texts, passages):
        def rest(text, places):
            if text is None or not len(places):
                return text
            spans, out, last = [m.span() for m in re.finditer(WORD, text)], [], 0
            for p in sorted(places, key=lambda p: p["first_word"]):
                out.append(text[last : max(last, spans[p["first_word"]][0])])
                last = max(last, spans[p["end_word"] - 1][1])
            return "".join([*out, text[last:]])

        return texts.combine(passages, rest)

    found = find_passages(documents, benchmark, window)
    return found.withColumn("text", cut("text", "passages")).select(*documents.columns)
