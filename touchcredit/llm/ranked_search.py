"""Rank documents for queries by their shared terms, with the Best Position Algorithm.

A term counts more the rarer it is and, with diminishing returns, the more often a document
holds it. Two passes read the documents. The first counts documents and terms. The second
takes the documents in blocks. A block keeps one list per query term with the impact of the
term on each document, highest first. A query reads its lists from the top, all at once, and
looks up every document it meets in the other lists directly. The best position of a list is
the end of its unbroken run of entries seen either way. No document still unseen can score
more than the impacts at the best positions add up to, so the query stops once that sum is
strictly below its kth score (at equal scores the smaller id would win). The kth score is
carried from block to block, and each task hands on k documents per query.

Terms are compared by 64-bit hashes. Queries are taken in blocks of ``QUERY_BYTES`` of text,
each with a pass of its own, so their number is not bound by a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.words import find_words, in_slices

#: Bytes between terms: all of ASCII but digits and letters.
_SEPARATOR = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Entries that the lists of a block hold together, about 50 bytes each; one document may add more.
BLOCK_ENTRIES = 1_000_000
#: Entries read from every list before the best positions are looked at; doubled each time.
FIRST_DEPTH = 16
QUERY_BYTES = 4 << 20


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    length = end - start
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


@dataclass
class Queries:
    """Distinct query terms (sorted hashes) and, per query, its terms with the times it names them."""

    ids: list[int]
    terms: np.ndarray
    own: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        words = find_words(rows["text"], lower=True, separator=_SEPARATOR)
        terms, place = np.unique(words.hash, return_inverse=True)
        own = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return cls(rows["query_id"].to_pylist(), terms, own)


def _entries(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and occurrences of every query term in the texts, by document, and the length of each text in terms."""
    words = find_words(batch["text"], lower=True, separator=_SEPARATOR)
    place = np.searchsorted(terms, words.hash)
    place[place == len(terms)] = 0
    hit = np.flatnonzero(terms[place] == words.hash) if len(terms) else np.zeros(0, dtype=np.int64)
    pair, times = np.unique(words.text_of_word()[hit] * max(1, len(terms)) + place[hit], return_counts=True)
    return pair // max(1, len(terms)), pair % max(1, len(terms)), times, np.diff(words.first)


@dataclass
class Weights:
    """What scoring needs of the whole corpus: documents with terms, their terms, and the weight of each query term."""

    documents: int
    length: int
    weight: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, terms: np.ndarray) -> Weights:
        """Count documents that hold each term; every task sends one row per term it met."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, total = np.zeros(len(terms) + 1, dtype=np.int64), 0
            for batch in in_slices(batches):
                _, term, _, length = _entries(batch, terms)
                found[:-1] += np.bincount(term, minlength=len(terms))
                found[-1] += (length > 0).sum()
                total += int(length.sum())
            some = np.append(np.flatnonzero(found), [-1])
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(np.append(found[some[:-1]], total), pa.int64())], ["term", "n"])

        rows = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        number = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist(), strict=True))
        documents = number.get(len(terms), 0)
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * number.get(t, 0) + 1))) for t in range(len(terms))]
        return cls(documents, number.get(-1, 0), np.array(weight, dtype=np.int64))


class Block:
    """Impact lists over some documents: by document for direct access, by term and falling impact for reading on."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.ids, self.term, self.impact = ids, term, impact
        self.doc_start = np.searchsorted(doc, np.arange(len(ids) + 1))
        order = np.lexsort((-impact, term))
        self.listed_doc, self.listed_impact = doc[order], impact[order]
        self.position = np.empty(len(order), dtype=np.int64)
        self.position[order] = np.arange(len(order))
        self.list_start = np.searchsorted(term[order], np.arange(terms + 1))
        self.seen = np.zeros(len(order) + 1, dtype=bool)
        self.met = np.zeros(len(ids), dtype=bool)
        self.times = np.zeros(terms, dtype=np.int64)

    def search(self, own: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add the block's documents that belong among the query's best."""
        start, end = self.list_start[own], self.list_start[own + 1]
        held = end > start
        own, times, start, end = own[held], times[held], start[held], end[held]
        if not len(own):
            return
        self.times[own] = times
        at, position, depth = start.copy(), start.copy(), FIRST_DEPTH
        touched, met = [], []
        # The sum of the impacts at the best positions bounds every document not met yet.
        while len(own) and (self.listed_impact[np.minimum(position, end - 1)] * times * (position < end)).sum() >= best.least():
            if (position == end).all():
                break
            upto = np.minimum(at + depth, end)
            docs = np.unique(self.listed_doc[_ranges(at, upto)])
            docs = docs[~self.met[docs]]
            at, depth = upto, depth * 2
            if len(docs):
                self.met[docs] = True
                met.append(docs)
                entry = _ranges(self.doc_start[docs], self.doc_start[docs + 1])
                score = self.impact[entry] * self.times[self.term[entry]]
                first = np.cumsum(self.doc_start[docs + 1] - self.doc_start[docs]) - (self.doc_start[docs + 1] - self.doc_start[docs])
                best.add(self.ids[docs], np.add.reduceat(score, first))
                place = self.position[entry[self.times[self.term[entry]] > 0]]
                self.seen[place] = True
                touched.append(place)
            for k in np.flatnonzero(position < end):
                rest = self.seen[position[k]:end[k]]
                run = int(np.argmin(rest))
                position[k] += len(rest) if rest[run] else run
        self.times[own] = 0
        for place in touched:
            self.seen[place] = False
        for docs in met:
            self.met[docs] = False


class Best:
    """The k best documents so far, by falling score, then id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The score below which a document is no use; documents that score 0 never are."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        use = scores >= self.least()
        if use.any():
            ids, scores = np.concatenate([self.ids, ids[use]]), np.concatenate([self.scores, scores[use]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]


def _search(texts: DataFrame, queries: Queries, weights: Weights, k: int) -> DataFrame:
    """query_id, doc_id and score of the k best documents of each task."""
    def impacts(times: np.ndarray, length: np.ndarray, term: np.ndarray) -> np.ndarray:
        damping = 25 + 75 * length * weights.documents // weights.length
        return weights.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damping))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        parts: list[tuple[np.ndarray, ...]] = []

        def finish() -> None:
            if parts:
                first = np.cumsum([0, *(len(p[0]) for p in parts)])
                doc = np.concatenate([p[1] + f for p, f in zip(parts, first, strict=False)])
                block = Block(np.concatenate([p[0] for p in parts]), doc, np.concatenate([p[2] for p in parts]),
                              np.concatenate([p[3] for p in parts]), len(queries.terms))
                for (own, times), found in zip(queries.own, best, strict=True):
                    block.search(own, times, found)
            parts.clear()

        for batch in in_slices(batches):
            doc, term, times, length = _entries(batch, queries.terms)
            impact = impacts(times, length[doc], term)
            use = impact > 0
            parts.append((batch["doc_id"].to_numpy(zero_copy_only=False), doc[use], term[use], impact[use]))
            if sum(len(p[1]) for p in parts) >= BLOCK_ENTRIES:
                finish()
        finish()
        for query, found in zip(queries.ids, best, strict=True):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(found.ids), pa.int64()), pa.array(found.ids, pa.int64()),
                                                  pa.array(found.scores, pa.int64())], ["query_id", "doc_id", "score"])

    return texts.where(F.col("doc_id").isNotNull()).mapInArrow(search, "query_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), doc_id and score of each query's k best documents, all if fewer score above 0.

    ``documents`` has doc_id and text, ``queries`` query_id and text; other columns are
    ignored. NULL and empty texts have no terms. Documents without an id count for the
    weights but are not ranked; rows that share an id are ranked each. Texts of rows that
    share a query_id make one query, equal ones once; rows without a query_id are left out.
    Equal scores rank by ascending doc_id. Empty tables give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = (queries.where(F.col("query_id").isNotNull()).groupBy(F.col("query_id").cast("long").alias("query_id"))
             .agg(F.array_join(F.sort_array(F.collect_set(F.col("text").cast("string"))), "\n").alias("text")))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / QUERY_BYTES))
    found = None
    for block in range(blocks):
        part = Queries.of(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).orderBy("query_id").toArrow())
        rows = _search(texts, part, Weights.count(texts, part.terms), k)
        found = rows if found is None else found.unionAll(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def ranked_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    items = spark.read.parquet(f"{location}/benchmark.parquet").withColumnRenamed("item_id", "query_id")
    return rank_documents(spark.read.parquet(f"{location}/documents.parquet"), items).withColumnRenamed("query_id", "item_id")
