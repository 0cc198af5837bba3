"""The quality model against a brute-force one, on texts that the test makes up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from touchcredit.llm import quality as q


def _model(texts):
    """Probability of a character after others, by the textbook formula on plain dictionaries."""
    seen = Counter(p[i:i + q.ORDER] for t in texts for p in ["\n" * (q.ORDER - 1) + t] for i in range(len(t)))
    orders = {q.ORDER: seen}
    for k in range(q.ORDER - 1, 0, -1):
        orders[k] = Counter(g[1:] for g in orders[k + 1])
    discount = {}
    for k, counts in orders.items():
        n = [0] + [max(1, sum(c == x for c in counts.values())) for x in (1, 2, 3, 4)]
        discount[k] = [min(x, max(0, x - (x + 1) * n[1] / (n[1] + 2 * n[2]) * n[x + 1] / n[x])) for x in (1, 2, 3)]

    def probability(context, char):
        k = len(context) + 1
        lower = probability(context[1:], char) if context else 1 / (len(orders[1]) + 1)
        after = [(g, c) for g, c in orders[k].items() if g[:-1] == context]
        if not after:
            return lower
        off = lambda c: discount[k][min(c, 3) - 1]
        own = orders[k].get(context + char, 0)
        return ((own - off(own) if own else 0) + sum(off(c) for _, c in after) * lower) / sum(c for _, c in after)

    return probability


def test_surprise_equals_brute_force(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice("aab cжя😀\n") for _ in range(draw.choice([1, 3, 40, 150]))) for _ in range(24)] + [None, "", "zz\0z", "a"]
    rows = [(i if i % 7 else None, t, "xx", 0.5) for i, t in enumerate(texts)] + [(1, texts[1], "xx", 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, total double")
    half = {r.text: r.half for r in documents.select("text", q.half_of(F.col("text")).alias("half")).collect()}
    trusted = [t for t in texts[:12] if t]
    models = [_model([t for t in trusted if half[t] == h]) for h in (0, 1)]
    model = q.smooth(q.count_ngrams(documents.where(F.col("text").isin(trusted)).dropDuplicates(["text"])))
    expected = []
    for doc_id, text, *_ in rows:
        padded = "\n" * (q.ORDER - 1) + (text or "").replace("\0", "�")
        total = -sum(math.log(models[1 - half[text]](padded[i:i + q.ORDER - 1], padded[i + q.ORDER - 1])) for i in range(len(text or "")))
        expected.append((doc_id, len(text or ""), round(total, 3)))
    found = [(r.doc_id, r.chars, round(r.total, 3)) for r in q.surprise(documents, model).collect()]
    assert len(found) == len(expected)
    for a, b in zip(sorted(found, key=str), sorted(expected, key=str), strict=True):
        assert a[:2] == b[:2] and abs(a[2] - b[2]) < 0.01


def test_long_texts_are_counted_across_slices():
    import pyarrow as pa
    text = "abcdefg" * (q._SLICE // 3)
    parts = [q._distinct(codes, owner)[0] for codes, owner in q._characters(pa.array(["x", text, None, "y"]))]
    assert len(parts) > 2 and sum(map(len, parts)) == len(text) + 2


def test_odd_tables_are_judged(spark):
    documents = spark.createDataFrame([(1, None, None, 1), (None, "", "xx", 2), (3, "plain", None, 3), (3, "plain", None, 3)],
                                      "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(3, 1), (None, None)], "doc_id long, quality int")
    assert [r.accepted for r in q.classify(documents, labels).collect()] == [True] * 4
    assert q.keep_good_documents(documents, labels).columns == documents.columns
    for docs, marks, rows in ((documents, labels.limit(0), 4), (documents.limit(0), labels, 0)):
        assert q.keep_good_documents(docs, marks).count() == q.classify(docs, marks).where("accepted").count() == rows


def test_shards_travel_whole_and_compressed():
    texts = [f"The {n} mills by the river grind rye, oats and barley. " * 20 for n in range(400)] + [""]
    batch = pa.RecordBatch.from_pydict({"shard": [n % 3 for n in range(401)], "doc_id": [None, *range(1, 401)], "text": texts})
    out = pa.Table.from_batches(q.packed(iter([batch, batch.slice(0, 0)])))
    assert out["shard"].to_pylist() == [0, 1, 2]
    assert out.nbytes < sum(map(len, texts)) / 2
    for row in range(3):
        assert q.unpacked(out.slice(row, 1)).to_pylist() == [{"doc_id": n or None, "text": texts[n]} for n in range(row, 401, 3)]


def test_many_shards_and_buckets_give_the_same_surprise(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(n, "".join(draw.choice("aab cжя😀\n") for _ in range(60)), "xx") for n in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(2)
    model = q.smooth(q.count_ngrams(documents.where("doc_id < 20"))).checkpoint()
    found = []
    for size in (q.SHARD_BYTES, 500):
        monkeypatch.setattr(q, "SHARD_BYTES", size)
        found.append({r.doc_id: round(r.total, 3) for r in q.surprise(documents, model).collect()})
    assert len(found[0]) == 40 and found[0] == found[1]


def test_ngrams_travel_packed():
    text = " ".join(f"The {n} mills by the river grind {n * n} sacks of rye, oats and barley." for n in range(3000))
    shard = pa.Table.from_batches(q.packed(iter([pa.RecordBatch.from_pydict({"shard": [4], "doc_id": [1], "text": [text]})])))
    wanted = q._wanted(shard, 3)
    assert wanted["half"].to_pylist() == [1] * 3 and wanted["bucket"].to_pylist() == [0, 1, 2]
    padded = "\n" * (q.ORDER - 1) + text
    longest = {padded[i:i + q.ORDER] for i in range(len(text))}
    expected = {g[k:] for g in longest for k in range(q.ORDER)}
    ngrams = ["".join(map(chr, row[row > 0])) for r in wanted.to_pylist() for row in q._letters(r["ngrams"], r["size"])]
    assert len(ngrams) == len(expected) and set(ngrams) == expected
    assert wanted.nbytes < 4 * len(ngrams)
