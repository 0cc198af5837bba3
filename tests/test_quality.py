"""Data checks and the declared-check report."""

from __future__ import annotations

from tests.worked_case import raw_sources
from touchcredit.operators.quality import ColumnCheck, check_not_null, check_unique, quality_report
from touchcredit.operators.starter import filter_by_id, literal_rows
from touchcredit.plans.chain import StagedTables
from touchcredit.plans.refresh import DECLARED_CHECKS


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v long")
    assert check_not_null(df, "v").count() == 2
    assert [tuple(r) for r in check_unique(df, "v").collect()] == [(1, 2)]


def test_starter_models(spark):
    rows = literal_rows(spark)
    assert sorted(rows.collect(), key=str) == sorted([(1,), (None,)], key=str)
    assert [tuple(r) for r in filter_by_id(rows, 1).collect()] == [(1,)]


def test_declared_checks_on_worked_case(spark):
    staged = StagedTables.from_raw(raw_sources(spark))
    starter = literal_rows(spark)
    report = quality_report({"stage_events": staged.events, "stage_contacts": staged.contacts,
                             "literal_rows": starter, "filter_by_id": filter_by_id(starter)}, DECLARED_CHECKS)
    rows = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in report.collect()}
    assert len(rows) == 11
    failing = {k: v for k, v in rows.items() if not v[1]}
    assert failing == {("stage_contacts", "ga_user_id", "not_null"): (1, False),
                       ("literal_rows", "id", "not_null"): (1, False)}


def test_unique_check_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",)], "v string")
    report = quality_report({"t": df}, [ColumnCheck("t", "v", "unique")]).collect()
    assert [(r.failures, r.passed) for r in report] == [(2, False)]
