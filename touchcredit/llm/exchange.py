"""Ask, for very many 64-bit keys at once, whether they occur elsewhere in the corpus.

Documents are dealt into shards of a few megabytes. A shard sends each of its distinct
keys once, packed in one binary value per bucket of the key space, and gets one bit per
key back in the same order. Keys that fill much of the corpus (copied documents, license
lines) therefore cost one entry per shard and cannot overload a task, and a key costs
about eight bytes of shuffle. The shard repeats its own computation to read the answer,
so its rows are sorted first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a shard, and keys of a bucket, on average. Larger values suit larger executors.
SHARD_BYTES = 3 << 20
BUCKET_KEYS = 1 << 19

SENT = "shard long, bucket long, keys binary, owners binary"
ANSWER = "shard long, bucket long, bits binary"


def corpus_bytes(documents: DataFrame) -> int:
    """Total UTF-8 length of the text column."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_shards(documents: DataFrame, total_bytes: int) -> DataFrame:
    """Columns shard, doc_id, text; all rows of one doc_id share a shard, rows without an id are spread by text."""
    count = max(1, math.ceil(total_bytes / SHARD_BYTES))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return documents.select(F.pmod(key, F.lit(count)).alias("shard"),
                            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def bucket_count(total_keys: float) -> int:
    return max(1, math.ceil(total_keys / BUCKET_KEYS))


def ordered(table: pa.Table) -> pa.Table:
    """Rows of a shard by document id, then text, so that every pass sees one order; NULL ids come last."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))


def owner_ids(table: pa.Table) -> np.ndarray:
    """Document ids as integers; a NULL id sorts after all others."""
    return pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of the keys by bucket, and the bucket of each in that order."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order].astype(np.int64)


def send(shard: int, keys: np.ndarray, owners: np.ndarray | None, buckets: int,
         records: np.ndarray | None = None) -> pa.Table:
    """Rows of SENT for distinct keys, or for one record of a fixed width per key where given.

    ``owners`` is the document id of each key's first place in the shard.
    """
    sent = keys if records is None else records
    order, bucket = _by_bucket(keys, buckets)
    cut = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    parts = [order[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return pa.table({
        "shard": pa.array([shard] * len(parts), pa.int64()),
        "bucket": pa.array(bucket[cut[:-1]], pa.int64()),
        "keys": pa.array([sent[p].tobytes() for p in parts], pa.binary()),
        "owners": pa.array([None if owners is None else owners[p].tobytes() for p in parts], pa.binary()),
    })


def receive(keys: np.ndarray, answer: pa.Table, buckets: int, kind: np.dtype | None = None) -> np.ndarray:
    """The answer to each key that the shard sent: a bit, or a value of the given numpy type."""
    out = np.zeros(len(keys), dtype=kind or bool)
    order, bucket = _by_bucket(keys, buckets)
    for b, packed in zip(answer["bucket"].to_pylist(), answer["bits"].to_pylist(), strict=True):
        mine = order[np.searchsorted(bucket, b): np.searchsorted(bucket, b, side="right")]
        if kind is None:
            out[mine] = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=len(mine)).astype(bool)
        else:
            out[mine] = np.frombuffer(packed, dtype=kind)
    return out


def _answer(earlier: bool) -> Callable[[pa.Table], pa.Table]:
    def of_bucket(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, dtype=np.uint64) for k in table["keys"].to_pylist()]
        keys = np.concatenate(sent)
        if earlier:
            owners = np.concatenate([np.frombuffer(o, dtype=np.int64) for o in table["owners"].to_pylist()])
            shard = np.repeat(table["shard"].to_numpy(), [len(k) for k in sent])
            order = np.lexsort((shard, owners, keys))
        else:
            order = np.argsort(keys, kind="stable")
        repeats = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), dtype=bool)
        found[order[1:]] = repeats
        if not earlier:
            found[order[:-1]] |= repeats
        cut = np.cumsum([0, *(len(k) for k in sent)])
        bits = [np.packbits(found[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})
    return of_bucket


def found_elsewhere(sent: DataFrame) -> DataFrame:
    """ANSWER rows: whether another shard sent the key too."""
    return sent.groupBy("bucket").applyInArrow(_answer(earlier=False), ANSWER)


def found_earlier(sent: DataFrame) -> DataFrame:
    """ANSWER rows: whether a document with a smaller id in another shard sent the key too."""
    return sent.groupBy("bucket").applyInArrow(_answer(earlier=True), ANSWER)


def by_shard(shards: DataFrame, compute: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``compute(shard, ordered rows)`` to every shard."""
    def run(table: pa.Table) -> pa.Table:
        return compute(table["shard"][0].as_py(), ordered(table))
    return shards.groupBy("shard").applyInArrow(run, schema)


def with_answers(shards: DataFrame, answers: DataFrame, compute: Callable[[int, pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Apply ``compute(shard, ordered rows, answers)`` to every shard."""
    def run(table: pa.Table, answer: pa.Table) -> pa.Table:
        return compute(table["shard"][0].as_py(), ordered(table), answer)
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(run, schema)
