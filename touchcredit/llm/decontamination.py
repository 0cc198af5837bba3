"""Find benchmark items inside training texts, tolerating substituted words.

Each mask picks some word positions of a short stretch and ignores the others. Hashes of
the picked words are looked up among those of the benchmark, so a copy in which words
were replaced still hits wherever the replaced words fall on ignored positions. The masks
are chosen so that any ``MIN_WORDS`` words with up to two replaced ones hit at least once.
Around a hit, item and text are laid side by side and compared word by word.

Words are compared with A-Z in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.words import Words, find_words, in_slices, mix

#: Words a copied stretch must have (a shorter item counts as a whole), and the share of them that must agree.
MIN_WORDS = 13
SIMILARITY = 0.8
#: Items with fewer words say too little to be recognised.
LEAST_ITEM_WORDS = 5
MASKS = ("11111", "1101011", "1100100111")
#: Bytes of benchmark text that go to every task at once; a larger benchmark takes one pass over the texts per block.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22
LEAKS = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


def _masked(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every placement of the mask inside one text."""
    count = len(words.hash) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    keys = np.full(count, len(mask), dtype=np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words.hash[at: at + count]
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    start = np.flatnonzero(np.arange(count) + len(mask) <= last)
    return start, mix(keys[start])


def _stretch(equal: np.ndarray) -> tuple[int, int]:
    """The longest stretch with a share of SIMILARITY equal words, from one equal word to another."""
    balance = np.concatenate([[0.0], np.cumsum(equal - SIMILARITY)]) + 1e-9 * np.arange(len(equal) + 1)
    low, high = np.minimum.accumulate(balance), np.maximum.accumulate(balance[::-1])[::-1]
    start = end = best_start = best_end = 0
    while end < len(balance):
        if high[end] >= low[start]:
            if end - start > best_end - best_start:
                best_start, best_end = start, end
            end += 1
        else:
            start += 1
            end = max(end, start)
    inside = np.flatnonzero(equal[best_start:best_end])
    return (best_start + int(inside[0]), best_start + int(inside[-1]) + 1) if len(inside) else (0, 0)


class _Benchmark:
    """Word and mask hashes of a block of benchmark items."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.words = find_words(items["text"], lower=True)
        self.words.data = np.zeros(0, dtype=np.uint8)
        self.masks = []
        for mask in MASKS:
            start, keys = _masked(self.words, mask)
            order = np.argsort(keys, kind="stable")
            self.masks.append((mask, keys[order], start[order]))

    def hits(self, words: Words) -> np.ndarray:
        """Distinct pairs (text word, item word) that stand side by side, one per alignment of text and item."""
        found = []
        for mask, keys, places in self.masks:
            filled = np.zeros(1 << _FILTER_BITS, dtype=bool)
            filled[keys >> np.uint64(64 - _FILTER_BITS)] = True
            start, own = _masked(words, mask)
            maybe = filled[own >> np.uint64(64 - _FILTER_BITS)]
            start, own = start[maybe], own[maybe]
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
            count = high - low
            rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(np.stack([np.repeat(start, count), places[np.repeat(low, count) + rank]], axis=1))
        pairs = np.concatenate(found)
        text = np.searchsorted(words.first, pairs[:, 0], side="right")
        item = np.searchsorted(self.words.first, pairs[:, 1], side="right")
        _, one = np.unique(np.stack([text, item, pairs[:, 0] - pairs[:, 1]], axis=1), axis=0, return_index=True)
        return pairs[one]

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word in the text, words, and equal words of every copied stretch."""
        for at, place in self.hits(words).tolist():
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            item = int(np.searchsorted(self.words.first, place, side="right")) - 1
            item_first, item_end = int(self.words.first[item]), int(self.words.first[item + 1])
            before = min(place - item_first, at - int(words.first[text]))
            after = min(item_end - place, int(words.first[text + 1]) - at)
            equal = words.hash[at - before: at + after] == self.words.hash[place - before: place + after]
            start, end = _stretch(equal)
            if item_end - item_first >= LEAST_ITEM_WORDS and end - start >= min(MIN_WORDS, math.ceil(SIMILARITY * (item_end - item_first))):
                yield text, self.ids[item], at - before + start - int(words.first[text]), end - start, int(equal[start:end].sum())


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Stretches of benchmark items in the documents: doc_id, item_id, first_word, n_words, n_equal.

    A stretch counts when it has MIN_WORDS words (or most of a shorter item) of which a
    share of SIMILARITY agree in order. Documents without one give no rows. NULL and
    empty texts and items, and items below LEAST_ITEM_WORDS words, match nothing; repeated
    rows and items are reported each. An empty benchmark or table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [_search(texts, block) for block in _blocks(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their columns, that hold no stretch of a benchmark item."""
    for block in _blocks(benchmark):
        documents = documents.where(~_leaking(block)(F.col("text").cast("string")))
    return documents


def _leaking(block: _Benchmark) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def leaking(texts: pa.Array) -> pa.Array:
        found, at = np.zeros(len(texts), dtype=bool), 0
        for rows in in_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            for leak in block.leaks(find_words(rows["text"], lower=True)):
                found[at + leak[0]] = True
            at += rows.num_rows
        return pa.array(found)
    return leaking


def _blocks(benchmark: DataFrame) -> Iterator[_Benchmark]:
    """The benchmark in blocks of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BLOCK_BYTES))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for block in range(count):
        yield _Benchmark(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow())


def _search(texts: DataFrame, block: _Benchmark) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            found = list(block.leaks(find_words(rows["text"], lower=True)))
            columns = [pa.array([x[k] for x in found], pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"].take(columns[0]), *columns[1:]],
                                             ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    return texts.mapInArrow(search, LEAKS)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every stretch of a benchmark item in the documents."""
    return benchmark_leaks(spark.read.parquet(f"{location}/documents.parquet"),
                           spark.read.parquet(f"{location}/benchmark.parquet"))
