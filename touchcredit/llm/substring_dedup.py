"""Remove passages that already occurred earlier in the corpus.

A passage is a window of consecutive words. A word goes if any window over it has the
same words as a window that starts earlier (in a document with a smaller id, or earlier
in the same document). Windows are judged on the whole input, not on what is left.

Hashing every window of a large corpus would shuffle more than the corpus itself.
Shorter windows are therefore hashed first, only at word positions whose remainder
modulo ``period`` is in a difference cover: whatever the positions of two equal
passages, some offset below ``period`` puts both on the cover, so they share an anchor
of ``window - period + 1`` words there. Only full windows around a repeated anchor are
then compared exactly, by fingerprint of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import exchange
from touchcredit.llm.words import Words, find_words

WINDOW = 20
#: Differences of these four remainders give every remainder modulo 13.
PERIOD = 13
COVER = (0, 1, 3, 9)
#: Words of running text take about this many bytes; only sizes the buckets.
_WORD_BYTES = 6


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    size = window - PERIOD + 1
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.isin(place % PERIOD, COVER))
    at = at[at + size <= last[at]]
    return at, words.hash_windows(at, size)


def _candidates(words: Words, window: int, answer: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every full window that holds a repeated anchor."""
    at, keys = _anchors(words, window)
    distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = at[((count > 1) | exchange.receive(distinct, answer, buckets))[place]]
    near = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(near, np.maximum(repeated - PERIOD + 1, 0), 1)
    np.add.at(near, repeated + 1, -1)
    start = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = start[start + window <= last[start]]
    return start, words.hash_windows(start, window)


def _kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Kept words of each text joined by one space."""
    data = np.append(words.data, np.uint8(0x20))
    mask = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(mask, words.start[keep], 1)
    np.add.at(mask, words.end[keep], -1)
    mask = np.cumsum(mask[:-1], dtype=np.int8).astype(bool)
    text = words.text_of_word()[keep]
    follows = np.flatnonzero(keep)[1:][text[1:] == text[:-1]]
    spaces = words.start[follows] - 1
    data[spaces] = 0x20
    mask[spaces] = True
    size = np.add.reduceat(np.append(mask, False).astype(np.int64), words.offset)[:-1] if len(words.offset) > 1 else []
    size = np.where(np.diff(words.offset) > 0, size, 0)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    kept = data[mask]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(kept.tobytes()))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text (kept words joined by one space).

    A NULL or blank text has no words and gives an empty kept_text. Rows that share a
    doc_id count as one after the other in the order of their texts; rows without an id
    come after all others. An empty table gives no rows; other columns are ignored.
    ``window`` is at least 14 words.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be more than {PERIOD} words")
    total = exchange.corpus_bytes(documents)
    shards = exchange.in_shards(documents, total)
    words = total / _WORD_BYTES
    anchor_buckets = exchange.bucket_count(words * len(COVER) / PERIOD)
    window_buckets = exchange.bucket_count(words / 2)

    def send_anchors(shard: int, rows: pa.Table) -> pa.Table:
        _, keys = _anchors(find_words(rows["text"]), window)
        return exchange.send(shard, np.unique(keys), None, anchor_buckets)

    def windows(words: Words, answer: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidate windows, their keys, and the places where a key comes first in this shard."""
        start, keys = _candidates(words, window, answer, anchor_buckets)
        return start, keys, np.sort(np.unique(keys, return_index=True)[1])

    def send_windows(shard: int, rows: pa.Table, answer: pa.Table) -> pa.Table:
        words = find_words(rows["text"])
        start, keys, first = windows(words, answer)
        owners = exchange.owner_ids(rows)[words.text_of_word()[start[first]]]
        return exchange.send(shard, keys[first], owners, window_buckets)

    def remove(_: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        words = find_words(rows["text"])
        start, keys, first = windows(words, answers.filter(pc.equal(answers["step"], 1)))
        seen_before = np.ones(len(keys), dtype=bool)
        seen_before[first] = exchange.receive(keys[first], answers.filter(pc.equal(answers["step"], 2)), window_buckets)
        cover = np.zeros(len(words.hash) + window + 1, dtype=np.int64)
        np.add.at(cover, start[seen_before], 1)
        np.add.at(cover, start[seen_before] + window, -1)
        removed = np.cumsum(cover)[:len(words.hash)] > 0
        before = np.concatenate([[0], np.cumsum(removed)])
        return pa.table({"doc_id": rows["doc_id"], "n_words": np.diff(words.first),
                         "n_removed": before[words.first[1:]] - before[words.first[:-1]],
                         "kept_text": _kept_texts(words, ~removed).cast(pa.string())})

    shared_anchors = exchange.found_elsewhere(exchange.by_shard(shards, send_anchors, exchange.SENT))
    repeated_windows = exchange.found_earlier(exchange.with_answers(shards, shared_anchors, send_windows, exchange.SENT))
    answers = shared_anchors.withColumn("step", F.lit(1)).unionByName(repeated_windows.withColumn("step", F.lit(2)))
    return exchange.with_answers(shards, answers, remove, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """What the removal leaves of every document, as counts and a digest of the kept text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{location}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
