"""Corpus operators against brute force, round trips and held-out labels, on rows that the tests make up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from touchcredit.llm import (decontamination, html_extraction, jaccard_join, language_id, nearest_vectors, piece_encoding, quality,
                             secrets, substring_dedup, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, spans string"  # spans clashes with a result column


@pytest.fixture(scope="module")
def texts():
    """Invented word salad with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5)))
    prose = [[word() for _ in range(draw.choice([1, 2, 25, 90, 200]))] for _ in range(60)]
    passage = [word() for _ in range(60)]
    rows = [" ".join(p) for p in prose]
    rows += [" ".join(prose[4]), "\n".join(prose[5]), " ".join([*prose[6], "more"]), " ".join([*prose[7][:50], *passage, "x"])]
    rows += [" ".join(["y", *passage, *prose[8]]), "z " * 80, None, "", " \n", "é" * 5000]
    return [(i, t) for i, t in enumerate(rows)] + [(4, rows[4]), (None, rows[10])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s") for i, t in texts], SCHEMA).checkpoint()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _in_order(texts):
    return sorted(texts, key=lambda row: (row[0] is None, row[0] or 0, row[1] is None, (row[1] or "").encode()))


def test_repeated_windows_are_removed(documents, texts):
    seen, expected = set(), []
    for doc_id, text in _in_order(texts):
        words, gone = _words(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at: at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [tuple(r) for r in substring_dedup.remove_repeated_passages(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_long_passages_are_found_wherever_they_repeat(documents, texts):
    windows, expected = {}, {}
    for _, text in texts:
        words = _words(text)
        for at in range(len(words) - 49):
            windows[tuple(words[at: at + 50])] = windows.get(tuple(words[at: at + 50]), 0) + 1
    for doc_id, text in texts:
        words = _words(text)
        covered = {k for at in range(len(words) - 49) if windows[tuple(words[at: at + 50])] > 1 for k in range(at, at + 50)}
        if covered:
            expected[doc_id] = expected.get(doc_id, 0) + len(covered)
    found = {}
    for row in suffix_dedup.repeated_passages(documents).collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + row.n_words
    assert found == expected


@pytest.mark.parametrize(("length", "similarity"), [(3, 90), (5, 80)])
def test_links_and_groups_equal_brute_force(documents, texts, length, similarity):
    def shingles(text):
        words = _words(text.lower() if text else "")
        return {tuple(words[k: k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((i for (i, _), x in zip(texts, group, strict=True) if x == g and i is not None), default=None) for g in group}
    expected = [(i, len(s), ids[g]) for (i, _), s, g in zip(texts, sets, group, strict=True)]
    assert sorted(map(tuple, jaccard_join.link_documents(documents, length, similarity).collect()), key=str) == sorted(expected, key=str)
    assert jaccard_join.keep_one_of_each_group(documents).columns == documents.columns


def test_near_copies_with_a_few_changed_words_are_dropped(spark):
    # Made-up texts: the second replaces three words of the first, so 81 hundredths of the five-word passages are shared.
    words = [f"w{k}" for k in range(150)]
    changed = [f"x{k}" if k in (20, 70, 120) else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_pieces_equal_the_library_and_decode(documents, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_encoding.decode_texts(piece_encoding.encode_texts(documents)).collect()
    expected = [(i, library.encode(t or ""), t or "") for i, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_encoding_and_decoding_share_a_worker(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    together = piece_encoding.encode_and_decode_texts(documents)
    apart = piece_encoding.decode_texts(piece_encoding.encode_texts(documents))
    assert together.schema == apart.schema
    assert sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))
    assert together._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_secrets_are_placed_and_replaced(spark):
    # Made-up credentials.
    rows = [(1, "😀 password=abcdefgh1 x"), (2, "token: secret: abcdefghij"), (3, "k " + "a1" * 20), (4, None), (5, ""), (6, "plain words only")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "random"] for r in secrets.find_secrets(documents).collect()}
    assert spans == {1: [("assign", 2, 20)], 2: [], 3: [("hex", 2, 42)], 4: [], 5: [], 6: []}
    assert dict(map(tuple, secrets.redact_secrets(documents).collect()))[1] == "😀 [SECRET] x"


def test_leaks_survive_substituted_words(spark):
    item = [f"w{k}" for k in range(20)]
    changed = [*item[:6], "other", *item[7:14], "else", *item[15:]]
    rows = [(1, "before " + " ".join(item)), (2, " ".join(changed).upper() + " after"), (3, " ".join(item[:6])), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = sorted(map(tuple, decontamination.benchmark_leaks(documents, benchmark).collect()))
    assert found == [(1, 7, 1, 20, 20), (2, 7, 0, 20, 18)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(documents, benchmark).collect()) == [3, 4, 5]
    assert decontamination.benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-9, 9, (300, 4))
    vectors[:100] = vectors[0]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(999, None), (998, [1])], "vec_id long, vector array<long>")
    expected = []
    for query in range(0, 300, 50):
        best = sorted((-int(vectors[query] @ vectors[k]), k) for k in range(300) if k != query)[:5]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, nearest_vectors.nearest_vectors(table, table.where("vec_id % 50 = 0"), 5).collect())) == expected


def test_main_text_of_pages():
    page = "<nav><a>Home</a></nav><article class='post'><h1>T</h1><p>a &lt;b&gt;\n c<br>d</p><aside>x</aside><script>'</p>'</script><p>e</article><footer>f</footer>"
    assert html_extraction.main_text(page) == "T\na <b> c d\ne"
    assert [html_extraction.main_text(p) for p in (None, "", "<p>hi")] == ["", "", "hi"]


def test_main_text_is_whole_on_pages_that_mark_no_article():
    # Made-up pages.
    menu, long = "<ul>" + "<li><a>Elsewhere</a></li>" * 4 + "</ul>", "Running text. " * 20
    page = f"<div>{menu}</div><div><h1>A headline</h1><p>A short opening.</p><p>{long}</p></div><div>{menu}</div><div>Imprint</div>"
    assert html_extraction.main_text(page) == f"A headline\nA short opening.\n{long.strip()}"
    parted = html_extraction.main_text(f"<div>{menu}</div><div><h1>A headline</h1><p>{long}</p>{menu}<p>{long}</p><p>The end.</p></div>")
    assert parted.startswith("A headline\n") and parted.count(long.strip()) == 2 and parted.endswith("\nThe end.")


def test_classifiers_on_held_out_rows(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    documents, labels = (spark.read.parquet(f"{root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    unseen = language_id.held_out()
    found = language_id.identify_languages(documents, language_id.fit(documents.where(~unseen))).join(documents.where(unseen), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    half = labels.where("doc_id % 2 = 0")
    judged = quality.classify(documents, half).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert judged[judged.quality == 1].accepted.mean() > 0.97
    assert judged[judged.quality == 0].accepted.mean() < 0.1
