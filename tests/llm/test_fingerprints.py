"""Fingerprints against plain sets of paragraphs, on texts that the test makes up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchcredit.llm import fingerprints as f


def _pieces(text):
    return {line[i:i + f.STRETCH_CHARS] for line in (text or "").split("\n") for i in range(0, len(line), f.STRETCH_CHARS)}


def test_differences_of_any_size_are_recovered(spark):
    draw = random.Random(2)
    line = lambda: "".join(draw.choice("abc é") for _ in range(draw.choice([1, 10, 119, 120, 121, 300])))
    pairs = [(None, None), ("", None), ("a", None), ("\n\n", "a\na\na"), ("x" * 500, "x" * 500)]
    for size in (3, 20, 60, 200, 700):
        for changes in (0, 1, 5, 25, 80, 300):
            old = [line() for _ in range(size)]
            new = old[changes:] + [line() for _ in range(min(changes, size))]
            pairs.append(("\n".join(new), "\n".join(old)))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, new string, old string")
    rows = rows.select("i", *[f.paragraph_digests(F.col(c)).alias(c) for c in ("new", "old")])
    rows = rows.withColumn("changed", f.changed_paragraphs(F.col("new"), F.col("old"), f.sketch(F.col("new")), f.sketch(F.col("old"))))
    found = {r.i: r for r in rows.withColumn("near", f.likeness(F.col("new"), F.col("old"), F.col("changed"))).collect()}
    for i, (new, old) in enumerate(pairs):
        a, b = _pieces(new), _pieces(old)
        assert {(d.digest, d.n) for d in found[i].changed} == (
            {(d, 1) for d in set(found[i].new) - set(found[i].old)} | {(d, -1) for d in set(found[i].old) - set(found[i].new)})
        assert len(found[i].changed) == len(a ^ b)
        assert abs(found[i].near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12


def test_small_differences_need_the_fingerprint_only(spark):
    old = [f"paragraph {i}" for i in range(500)]
    new = ["changed", *old[1:300], "added", *old[300:]]
    rows = spark.createDataFrame([("\n".join(new), "\n".join(old))], "new string, old string")
    cells = [f.sketch(f.paragraph_digests(F.col(c))) for c in ("new", "old")]
    found = rows.select(f.peel(f.subtract(*cells)).alias("changed"), F.length(f.as_text(cells[0])).alias("size"),
                        *[F.xxhash64(F.lit(t)).alias(n) for n, t in (("c", "changed"), ("a", "added"), ("p", "paragraph 0"))]).first()
    assert {(d.digest, d.n) for d in found.changed} == {(found.c, 1), (found.a, 1), (found.p, -1)}
    assert found["size"] < 1000
