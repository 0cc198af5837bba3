"""Find long passages that occur more than once, with sparse suffix arrays.

A full suffix array holds one suffix per word. Here only the suffixes that start at a
minimiser are kept: of every run of ``PREFIX`` + 1 consecutive ``PREFIX``-word grams, the
one with the smallest hash. The choice depends on the words alone, so two copies of a
passage of ``MIN_WORDS`` words keep the same suffix, within its first half.

Suffixes whose first ``PREFIX`` words occur nowhere else are dropped by an exchange of
hashes. The others are sorted in ranges of the key space, with up to ``MIN_WORDS`` words
after the minimiser and ``PREFIX`` words before it. Each is compared with its neighbours,
in the order of what follows and in the order of what precedes, and the match is extended
to the right and left. Longer passages are joined from the matches along them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import exchange
from touchcredit.llm.words import Words, find_words, hash_rows

#: Shortest repeated passage that is reported, in words.
MIN_WORDS = 50
#: Words of a gram that minimisers are chosen from; half of the shortest passage.
PREFIX = MIN_WORDS // 2
_WORD_BYTES = 6
#: Matched words before and after the minimiser, and the document of the other copy.
_MATCH = np.dtype([("left", "u1"), ("right", "u1"), ("other", "<i8")])
PASSAGES = "doc_id long, first_word long, n_words long, other_doc_id long"


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) over every ``width`` consecutive values, by doubling."""
    have = 1
    while 2 * have <= width:
        values, have = pick(values[:-have], values[have:]), 2 * have
    return pick(values[:len(values) - (width - have)], values[width - have:])


def _minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the kept suffixes, and the hash of the first PREFIX words of each."""
    run = MIN_WORDS - PREFIX + 1
    grams = len(words.hash) - PREFIX + 1
    if grams < run:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    keys = words.hash_windows(np.arange(grams), PREFIX) | np.uint64(1)
    smallest = _sliding(np.minimum, keys, run)
    last = np.repeat(words.first[1:], np.diff(words.first))[:len(smallest)]
    smallest[np.arange(len(smallest)) + MIN_WORDS > last] = 0
    edge = np.zeros(run - 1, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, smallest, edge]), run) == keys)
    return at, keys[at]


def _contexts(words: Words, at: np.ndarray) -> np.ndarray:
    """Codes of the MIN_WORDS words from each place on, then of the PREFIX words before it, nearest first.

    Zero stands for words beyond the document.
    """
    codes = ((words.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1)).astype(">u4")
    text = np.searchsorted(words.first, at, side="right") - 1
    place = at[:, None] + np.concatenate([np.arange(MIN_WORDS), -1 - np.arange(PREFIX)])
    within = (place >= words.first[text][:, None]) & (place < words.first[text + 1][:, None])
    return np.where(within, codes[np.where(within, place, 0)], np.array(0, dtype=">u4"))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows; a zero ends it."""
    differ = np.ones((len(a), a.shape[1] + 1), dtype=bool)
    differ[:, :-1] = (a != b) | (a == 0)
    return differ.argmax(axis=1)


def _compare(records: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with a neighbour in either order."""
    found = np.zeros(len(records), dtype=_MATCH)
    after, before = records[:, :MIN_WORDS], records[:, MIN_WORDS:]
    prefix = records[:, :PREFIX]
    for by in (records, np.hstack([prefix, before, after[:, PREFIX:]])):
        order = np.argsort(np.ascontiguousarray(by).view(f"S{4 * records.shape[1]}").ravel(), kind="stable")
        a, b = order[:-1], order[1:]
        right, left = _common(after[a], after[b]), _common(before[a], before[b])
        for mine, other in ((a, b), (b, a)):
            better = right + left > found["left"][mine].astype(int) + found["right"][mine]
            chosen = mine[better]
            found["left"][chosen], found["right"][chosen] = left[better], right[better]
            found["other"][chosen] = owners[other[better]]
    return _complete(found, records, owners)


def _complete(found: np.ndarray, records: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Widen the matches to every repeated window of MIN_WORDS words over the minimiser.

    The best partner of a suffix need not be its neighbour in either order, if a third
    passage agrees longer on one side only. Equal windows at equal places settle those.
    """
    codes = np.hstack([records[:, MIN_WORDS:][:, ::-1], records[:, :MIN_WORDS]]).astype(np.uint64)
    short = found["left"].astype(int) + found["right"] < MIN_WORDS
    for left in range(PREFIX + 1):
        window = codes[:, PREFIX - left: PREFIX - left + MIN_WORDS]
        keys = hash_rows(window)
        keys[(window == 0).any(axis=1)] = 0
        order = np.argsort(keys, kind="stable")
        same = (keys[order][1:] == keys[order][:-1]) & (keys[order][1:] != 0)
        for mine, other in ((order[:-1][same], order[1:][same]), (order[1:][same], order[:-1][same])):
            new = short[mine]
            found["left"][mine[new]], found["right"][mine[new]] = left, MIN_WORDS - left
            found["other"][mine[new]] = owners[other[new]]
            short[mine] = False
            found["left"][mine] = np.maximum(found["left"][mine], left)
            found["right"][mine] = np.maximum(found["right"][mine], MIN_WORDS - left)
    return found


def _answer(table: pa.Table) -> pa.Table:
    sent = [np.frombuffer(k, dtype=">u4").reshape(-1, MIN_WORDS + PREFIX) for k in table["keys"].to_pylist()]
    owners = np.concatenate([np.frombuffer(o, dtype=np.int64) for o in table["owners"].to_pylist()])
    found = _compare(np.concatenate(sent), owners)
    cut = np.cumsum([0, *(len(k) for k in sent)])
    packed = [found[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "bits": pa.array(packed, pa.binary())})


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of MIN_WORDS or more words that occur more than once, one row per place.

    Columns: doc_id, first_word (from 0), n_words, other_doc_id (a document with another
    copy of its longest part; the same document where the passage repeats inside it).
    Documents without such a passage, NULL and short texts give no rows. Repeated rows
    are copies of each other. A row without doc_id takes part with a NULL id.
    """
    total = exchange.corpus_bytes(documents)
    shards = exchange.in_shards(documents, total)
    kept = total / _WORD_BYTES * 2 / (PREFIX + 2)
    key_buckets = exchange.bucket_count(kept)
    suffix_buckets = exchange.bucket_count(kept * (MIN_WORDS + PREFIX) / 8)

    def send_keys(shard: int, rows: pa.Table) -> pa.Table:
        return exchange.send(shard, np.unique(_minimisers(find_words(rows["text"]))[1]), None, key_buckets)

    def suffixes(rows: pa.Table, answer: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Repeated suffixes of a shard; equal contexts are sent once."""
        words = find_words(rows["text"])
        at, keys = _minimisers(words)
        distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = ((count > 1) | exchange.receive(distinct, answer, key_buckets))[place]
        at, keys = at[repeated], keys[repeated]
        contexts = _contexts(words, at)
        rows_as_bytes = np.ascontiguousarray(contexts).view(f"V{4 * (MIN_WORDS + PREFIX)}").ravel()
        _, first, same = np.unique(rows_as_bytes, return_index=True, return_inverse=True)
        return words, at, keys, contexts, first, same

    def send_suffixes(shard: int, rows: pa.Table, answer: pa.Table) -> pa.Table:
        words, at, keys, contexts, first, _ = suffixes(rows, answer)
        owners = exchange.owner_ids(rows)[np.searchsorted(words.first, at[first], side="right") - 1]
        return exchange.send(shard, keys[first], owners, suffix_buckets, contexts[first])

    def report(_: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
        words, at, keys, contexts, first, same = suffixes(rows, answers.filter(pc.equal(answers["step"], 1)))
        match = exchange.receive(keys[first], answers.filter(pc.equal(answers["step"], 2)), suffix_buckets, _MATCH)[same]
        ids, text = exchange.owner_ids(rows), np.searchsorted(words.first, at, side="right") - 1
        copies = np.bincount(same, minlength=len(first))[same] > 1
        if copies.any():
            order = np.argsort(same, kind="stable")
            other = np.empty(len(at), dtype=np.int64)
            other[order] = np.roll(order, 1)
            wrap = order[np.flatnonzero(np.diff(same[order], prepend=-1))]
            last = order[np.append(np.flatnonzero(np.diff(same[order])), len(order) - 1)]
            other[wrap] = last
            match["right"][copies] = (contexts[copies, :MIN_WORDS] != 0).sum(axis=1)
            match["left"][copies] = (contexts[copies, MIN_WORDS:] != 0).sum(axis=1)
            match["other"][copies] = ids[text[other[copies]]]
        size = match["left"].astype(np.int64) + match["right"]
        at, text, match, size = (x[size >= MIN_WORDS] for x in (at, text, match, size))
        start, end = at - match["left"], at + match["right"]
        order = np.lexsort((start, text))
        start, end, text, other, size = (x[order] for x in (start, end, text, match["other"], size))
        reach = np.maximum.accumulate(end) if len(end) else end
        opens = np.ones(len(start), dtype=bool)
        opens[1:] = (start[1:] > reach[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(opens)
        if len(begin):
            span_end = np.maximum.reduceat(end, begin)
            group = np.cumsum(opens) - 1
            best = np.lexsort((-size, group))[begin]
        else:
            span_end, best = end, begin
        null = np.iinfo(np.int64).max
        doc, partner = ids[text[begin]], other[best]
        return pa.table({"doc_id": pa.array(doc, mask=doc == null), "first_word": start[begin] - words.first[text[begin]],
                         "n_words": span_end - start[begin], "other_doc_id": pa.array(partner, mask=partner == null)})

    shared = exchange.found_elsewhere(exchange.by_shard(shards, send_keys, exchange.SENT))
    compared = exchange.with_answers(shards, shared, send_suffixes, exchange.SENT).groupBy("bucket").applyInArrow(
        _answer, exchange.ANSWER)
    answers = shared.withColumn("step", F.lit(1)).unionByName(compared.withColumn("step", F.lit(2)))
    return exchange.with_answers(shards, answers, report, PASSAGES)


def repeated_passage_report(spark: SparkSession, location: str) -> DataFrame:
    """Every long passage that the documents share, by document."""
    return repeated_passages(spark.read.parquet(f"{location}/documents.parquet"))
