"""Keyed merge: replacement, insertion, quarantine, idempotence and order independence."""

from __future__ import annotations

from touchcredit.sources.upsert import batch_key_problems, quarantined_rows, upsert_by_key

SCHEMA = "id long, v string, w string"


def test_merge_replaces_inserts_and_keeps(spark):
    existing = spark.createDataFrame([(1, "a", None), (2, "b", None)], SCHEMA)
    incoming = spark.createDataFrame([(2, "B", None), (3, "c", None)], SCHEMA)
    merged = upsert_by_key(existing, incoming, "id")
    assert sorted(merged.collect()) == sorted([(1, "a", None), (2, "B", None), (3, "c", None)])
    again = upsert_by_key(merged, incoming, "id")
    assert sorted(again.collect()) == sorted(merged.collect())


def test_unusable_batch_rows_are_quarantined(spark):
    existing = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (None, "n", "x")], SCHEMA)
    incoming = spark.createDataFrame([
        (2, "B", None), (2, "B", None),   # an exact repeat counts once
        (3, "c", "x"), (3, "C", "x"),     # conflicting contents
        (None, "z", "x"),                 # no key
        (4, "d", None),
    ], SCHEMA)
    merged = sorted(upsert_by_key(existing, incoming, "id").collect(), key=str)
    assert merged == sorted([(1, "a", "x"), (1, "a", "x"), (None, "n", "x"), (2, "B", None), (4, "d", None)],
                            key=str)
    problems = {(r.key_value, r.reason, r.row_count) for r in batch_key_problems(incoming, "id", "t").collect()}
    assert problems == {(None, "null_key", 1), (3, "conflicting_key", 2)}
    refused = sorted(((r.id, r.reason) for r in quarantined_rows(incoming, "id", "t").collect()), key=str)
    assert refused == sorted([(None, "null_key"), (3, "conflicting_key"), (3, "conflicting_key")], key=str)


def test_nulls_inside_rows_compare_equal(spark):
    incoming = spark.createDataFrame([(5, None, "x"), (5, None, "x")], SCHEMA)
    assert batch_key_problems(incoming, "id", "t").count() == 0
    assert upsert_by_key(incoming.limit(0), incoming, "id").count() == 1


def test_result_does_not_depend_on_order(spark):
    existing = spark.createDataFrame([(i, f"e{i}", None) for i in range(50)], SCHEMA)
    incoming = spark.createDataFrame([(i, f"n{i}", None) for i in range(25, 75)] + [(30, "other", None)], SCHEMA)
    a = upsert_by_key(existing.repartition(3), incoming.repartition(5), "id").collect()
    b = upsert_by_key(existing.orderBy("v"), incoming.orderBy("w", "v"), "id").collect()
    assert sorted(a, key=str) == sorted(b, key=str)
