"""Ranked search against scoring every document, on rows that the test makes up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from touchcredit.llm import ranked_search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _score_all(documents, queries, k):
    texts = [(i, Counter(_terms(t))) for i, t in documents]
    number, length = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    out = []
    for query, text in queries:
        found = []
        for doc, count in texts:
            score, n = 0, sum(count.values())
            for term in _terms(text):
                if tf := count[term]:
                    w = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(term in c for _, c in texts) + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * n * number // length)))
            if score and doc is not None:
                found.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [40, 1_000_000])
def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefgh") * draw.choice([1, 1, 1, 2, 3]) + draw.choice(["", "É", "7", "é"])
    text = lambda n: draw.choice([" ", "-", "\n"]).join(word().title() if draw.random() < 0.2 else word() for _ in range(n))
    documents = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(300)]
    documents += [(400 + i, documents[7][1]) for i in range(20)] + [(500, None), (501, ""), (502, " -! "), (None, "aa bb"), (3, "bb bb")]
    queries = [(i, text(draw.choice([1, 3, 20]))) for i in range(15)] + [(20, None), (21, "zzz"), (22, documents[7][1]), (23, "a a a b")]
    rows = spark.createDataFrame([(i, t, "x", 1.0) for i, t in documents], "doc_id long, text string, term string, score double").repartition(3)
    found = ranked_search.rank_documents(rows, spark.createDataFrame(queries, "query_id long, text string"), 10)
    assert sorted(tuple(r) for r in found.collect()) == _score_all(documents, queries, 10)


def test_search_stops_before_the_end_of_the_lists(monkeypatch):
    import numpy as np
    doc, term = np.repeat(np.arange(5000), 2), np.tile([0, 1], 5000)
    impact = np.repeat(np.arange(5000, 0, -1), 2)
    block = ranked_search.Block(np.arange(5000), doc, term, impact, 2)
    asked = []
    monkeypatch.setattr(ranked_search.Best, "add", (lambda add: lambda self, ids, scores: (asked.append(len(ids)), add(self, ids, scores)))(
        ranked_search.Best.add))
    best = ranked_search.Best(10)
    block.search(np.array([0, 1]), np.array([1, 1]), best)
    assert best.ids.tolist() == list(range(10)) and sum(asked) < 100
    assert not block.seen.any() and not block.met.any()


def test_empty_tables_and_repeated_queries(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (1, "a"), (1, "c"), (None, "b")], "query_id long, text string")
    assert [(r.query_id, r.rank, r.doc_id) for r in ranked_search.rank_documents(documents, queries).collect()] == [(1, 1, 2), (1, 2, 1)]
    assert ranked_search.rank_documents(documents.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(documents, queries.limit(0)).count() == 0
