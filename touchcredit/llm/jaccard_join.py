"""Link documents whose word shingles overlap almost entirely, exactly.

The search for partners is a T-occurrence problem: a document with ``a`` shingles can only
link with one that shares at least ``T`` of them, the required similarity times ``a``, rounded
up. DivideSkip solves it over inverted lists: the shortest lists are merged and counted, and
only for documents that occur there often enough are the long lists probed by binary search.

Inverted lists of a whole corpus do not fit one task, so documents that may link are first
brought together. With the shingles of every document ordered from rare to common, two linked
documents share one of their first ``a - T + 1``. Most shingles occur in one document only,
so few documents have a shared one that early. Documents that share such a shingle, directly
or through others, form a block; large blocks are cut into pieces, and every pair of pieces
is searched. Equal shingle sets are one node throughout, so exact copies cost nothing further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import exchange
from touchcredit.llm.components import connected_components
from touchcredit.llm.selection import with_ids
from touchcredit.llm.words import find_words, in_slices, mix, released
from touchcredit.llm.workspace import shared_folder

#: Words of a shingle, and the share (in hundredths) that intersection / union has to reach, unless the caller says otherwise.
SHINGLE_WORDS = 3
SIMILARITY = 90
#: Shingles of one piece of a block.
PIECE_SHINGLES = 400_000
_NO_ID = 1 << 62


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct shingle, sorted by both; a text with fewer words is one shingle."""
    words = find_words(texts, lower=True)
    at, keys = words.windows(shingle_words)
    owner = np.searchsorted(words.first, at, side="right") - 1
    count = np.diff(words.first)
    for size in range(1, shingle_words):
        short = np.flatnonzero(count == size)
        owner, keys = np.append(owner, short), np.append(keys, words.hash_windows(words.first[short], size))
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
    return owner[new], keys[new]


def set_hashes(owner: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """A hash of each text's whole shingle set."""
    total = np.zeros(count, dtype=np.uint64)
    np.add.at(total, owner, mix(keys + np.uint64(0x51ED27)))
    return mix(total + np.bincount(owner, minlength=count).astype(np.uint64))


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(x, dtype=kind) for x in column.to_pylist())])


def _shared_keys(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """For a bucket of shingles: those that several nodes have, with the number of nodes, sent to each of the nodes."""
    def of_bucket(table: pa.Table) -> pa.Table:
        keys, nodes = _unpacked(table["keys"], np.uint64), _unpacked(table["owners"], np.int64)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
        keys, nodes = keys[new], nodes[new]
        count = np.diff(np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)))
        count = np.repeat(count, count).astype(np.uint64)
        shared = count > 1
        records = np.stack([keys[shared], count[shared]], axis=1)
        return exchange.send(0, nodes[shared].view(np.uint64), nodes[shared], buckets, records)
    return lambda table: released(of_bucket(table))


def _rarest_keys(buckets: int, similarity: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a bucket of nodes: the shared shingles among the rarest of each node, one of which every partner has there too."""
    def of_bucket(shared: pa.Table, known: pa.Table) -> pa.Table:
        nodes = _unpacked(shared["owners"], np.int64)
        keys, count = _unpacked(shared["keys"], np.uint64).reshape(-1, 2).T
        order = np.lexsort((keys, count, nodes))
        nodes, keys = nodes[order], keys[order]
        name, first, own, several = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
        known = known.sort_by("node")
        size = known["size"].to_numpy()[np.searchsorted(known["node"].to_numpy(), name)]
        rarest = size + similarity * size // -100 + 1 - (size - several)
        sent = np.arange(len(nodes)) - first[own] < rarest[own]
        return exchange.send(0, keys[sent], nodes[sent], buckets)
    return lambda shared, known: released(of_bucket(shared, known))


def _same_key(table: pa.Table) -> pa.Table:
    """Links from every node that has a shingle to the smallest one, for a bucket of shingles."""
    keys, nodes = _unpacked(table["keys"], np.uint64), _unpacked(table["owners"], np.int64)
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    hub = np.repeat(nodes[first], np.diff(np.append(first, len(keys))))
    pairs = np.unique(np.stack([nodes, hub], axis=1)[nodes != hub], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def divide_skip(owner: np.ndarray, keys: np.ndarray, count: int, similarity: int) -> Iterator[tuple[int, int]]:
    """Links that connect all texts that belong together; texts already connected are not compared again."""
    first = np.searchsorted(owner, np.arange(count + 1))
    size = np.diff(first)
    by_key = np.argsort(keys, kind="stable")
    listed, sorted_keys = owner[by_key], keys[by_key]
    begins = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    lengths = np.diff(np.append(begins, len(keys)))
    list_of = np.empty(len(keys), dtype=np.int64)
    list_of[by_key] = np.repeat(np.arange(len(begins)), lengths)
    parent = np.arange(count)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for text in range(count):
        total = int(size[text])
        needed = -(-similarity * total // 100)
        lists = list_of[first[text]: first[text + 1]]
        order = np.argsort(lengths[lists], kind="stable")
        often = min(needed, 1 + total // 20)
        short = lists[order[: total - needed + often]]
        short = short[lengths[short] > 1]
        if len(short) < often or not total:
            continue
        merged = np.concatenate([listed[begins[x]: begins[x] + lengths[x]] for x in short])
        occurs = np.bincount(merged[merged > text] - text, minlength=1)
        own = keys[first[text]: first[text + 1]]
        for other in (np.flatnonzero(occurs >= often) + text).tolist():
            if other == text or 100 * min(total, size[other]) < similarity * max(total, size[other]) or root(text) == root(other):
                continue
            theirs = keys[first[other]: first[other + 1]]
            found = np.searchsorted(theirs, own)
            shared = int((theirs[np.minimum(found, len(theirs) - 1)] == own).sum())
            if 100 * shared >= similarity * (total + int(size[other]) - shared):
                parent[root(other)] = root(text)
                yield text, other


def _links(shingle_words: int, similarity: int) -> Callable[[pa.Table], pa.Table]:
    def of_tile(table: pa.Table) -> pa.Table:
        owner, keys = shingle_sets(table["text"], shingle_words)
        links = np.array(list(divide_skip(owner, keys, table.num_rows, similarity)), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": table["first_id"].take(links[:, 0]), "b": table["first_id"].take(links[:, 1])})
    return lambda table: released(of_tile(table))


def _signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """id, size and node (hash of the shingle set) of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            owner, keys = shingle_sets(rows["text"], shingle_words)
            size = np.bincount(owner, minlength=rows.num_rows)
            node = set_hashes(owner, keys, rows.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(size, pa.int64()), pa.array(node)], ["id", "size", "node"])
    return texts.mapInArrow(sign, "id long, size long, node long")


def _shingles(texts: DataFrame, shingle_words: int, buckets: int) -> DataFrame:
    """Shingles with their nodes, packed by bucket; a node is sent once per task."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for rows in in_slices(batches):
            owner, keys = shingle_sets(rows["text"], shingle_words)
            node = set_hashes(owner, keys, rows.num_rows).view(np.int64)
            fresh = np.zeros(rows.num_rows, dtype=bool)
            for at, x in enumerate(node.tolist()):
                fresh[at] = x not in sent
                sent.add(x)
            mine = fresh[owner]
            yield from exchange.send(0, keys[mine], node[owner[mine]], buckets).to_batches()
    return texts.mapInArrow(send, exchange.SENT)


def _may_link(texts: DataFrame, nodes: DataFrame, shingle_words: int, similarity: int, shingles: int) -> DataFrame:
    """Edges (a, b) that connect all nodes which may link."""
    buckets = exchange.bucket_count(shingles)
    shared = _shingles(texts, shingle_words, buckets).groupBy("bucket").applyInArrow(_shared_keys(buckets), exchange.SENT)
    bucket = F.shiftrightunsigned(F.shiftrightunsigned("node", 32) * F.lit(buckets), 32)
    known = nodes.select(bucket.alias("bucket"), "node", "size")
    rarest = shared.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(_rarest_keys(buckets, similarity), exchange.SENT)
    return rarest.groupBy("bucket").applyInArrow(lambda table: released(_same_key(table)), "a long, b long")


def link_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document.

    Two documents link when the shingles of ``shingle_words`` words that they share are at
    least ``similarity`` hundredths of those that either has. Words are compared with A-Z in
    lower case. A text of fewer words has its word sequence as its only shingle. NULL and blank texts have none and link with nothing:
    their component is their own doc_id. Rows without doc_id take part; their component is
    NULL if no member has an id. Rows that share a doc_id are one document when it links.
    """
    shared_folder(documents.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(_NO_ID))
    texts = documents.select(key.alias("id"), F.col("text").cast("string").alias("text"))
    signed = _signatures(texts, shingle_words).checkpoint()
    nodes = signed.where("size > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.max("size").alias("size"))

    shingles = signed.agg(F.sum("size")).first()[0] or 0
    blocks = connected_components(_may_link(texts, nodes, shingle_words, similarity, shingles))
    members = blocks.join(nodes, "node").select("first_id", "node", "size", F.col("component").alias("block")).checkpoint()
    pieces = members.groupBy("block").agg(F.ceil(F.sum("size") / PIECE_SHINGLES).alias("pieces"), F.sum("size").alias("total"))
    bins = max(1, math.ceil((members.agg(F.sum("size")).first()[0] or 0) / PIECE_SHINGLES))
    small = F.col("total") < PIECE_SHINGLES / 4
    piece = F.pmod(F.col("node"), F.col("pieces"))
    placed = members.join(pieces, "block").select(
        "first_id", "node", F.when(small, F.pmod("block", F.lit(bins))).otherwise(F.col("block")).alias("block"), small.alias("packed"),
        piece.alias("piece"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other"))
    found = with_ids(texts, members.select(F.col("first_id").alias("id")), "id").dropDuplicates(["id", "text"])
    tiles = found.join(placed, F.col("id") == F.col("first_id")).select(
        "block", "packed", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "first_id", "text")
    links = tiles.groupBy("block", "packed", "low", "high").applyInArrow(_links(shingle_words, similarity), "a long, b long")
    groups = connected_components(links)

    grouped = nodes.join(groups, F.col("first_id") == groups["node"], "left").select(
        nodes["node"], F.coalesce("component", "first_id").alias("component"))
    own = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    real = lambda column: F.when(column < _NO_ID, column)
    return signed.join(grouped, "node", "left").select(
        real(F.col("id")).alias("doc_id"), F.col("size").alias("n_shingles"), real(own).alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The documents, with their columns, that have the smallest doc_id of their group (see ``link_documents``).

    Of rows that share a doc_id one stays. Rows without a doc_id stay.
    """
    kept = link_documents(documents, shingle_words, similarity).where("component_id = doc_id").groupBy("doc_id").count().checkpoint()
    single = with_ids(documents, kept.where("count = 1").select("doc_id"))
    repeated = with_ids(documents, kept.where("count > 1").select("doc_id")).dropDuplicates(["doc_id"])
    return single.unionAll(repeated).unionAll(documents.where("doc_id IS NULL"))


def linked_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_documents(spark.read.parquet(f"{location}/documents.parquet"))
