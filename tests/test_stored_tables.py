"""Stored tables keep what earlier runs merged, and stay readable while later runs write."""

from __future__ import annotations

from collections import Counter

import pytest

from touchcredit.plans import refresh
from touchcredit.sources import versions
from touchcredit.sources.versions import StoredTable

SCHEMA = "event_id long, v string"


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _merge(spark, table, rows, source):
    return table.merge(spark.createDataFrame(rows, SCHEMA), source, "batch")


@pytest.fixture
def table(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path / "t"), "event_id")
    _merge(spark, stored, [(1, "a"), (1, "a"), (2, "b"), (None, "n"), *[(i, "x") for i in range(10, 30)]], "first")
    return stored


def test_each_batch_merges_into_what_the_last_left(spark, table):
    old = table.read()
    _merge(spark, table, [(2, "B"), (2, "B"), (3, "c"), (4, "x"), (4, "y"), (None, "z")], "second")
    after_second = table.read()
    _merge(spark, table, [(3, "C"), (4, "d")], "third")
    kept = Counter([(1, "a"), (1, "a"), (None, "n"), *[(i, "x") for i in range(10, 30)]])
    assert _rows(table.read()) == kept + Counter([(2, "B"), (3, "C"), (4, "d")])
    assert _rows(after_second) == kept + Counter([(2, "B"), (3, "c")])
    assert _rows(old) == kept + Counter([(2, "b")])
    assert Counter((r.event_id, r.v, r.run, r.reason, r.table_name) for r in table.refused().collect()) == Counter(
        [(4, "x", 1, "conflicting_key", "batch"), (4, "y", 1, "conflicting_key", "batch"), (None, "z", 1, "null_key", "batch")])


def test_a_small_batch_leaves_the_stored_rows_where_they_are(spark, table):
    first = table.current()
    second = _merge(spark, table, [(2, "B")], "second")
    assert second.base == first.base and len(second.changes) == 1


def test_a_batch_that_was_merged_changes_nothing(spark, table):
    made = _merge(spark, table, [(2, "B")], "second")
    _merge(spark, table, [(2, "C")], "third")
    assert _merge(spark, table, [(2, "B")], "second") == made
    assert len(table.versions()) == 3 and (2, "C") in _rows(table.read())


def test_many_or_large_changes_are_folded_into_a_new_base(spark, table, monkeypatch):
    monkeypatch.setattr(versions, "MAX_CHANGES", 2)
    for n in range(4):
        _merge(spark, table, [(2, str(n)), (100 + n, "new")], f"batch {n}")
    assert [len(v.changes) for v in table.versions()] == [0, 1, 2, 0, 1]
    grown = _rows(table.read())
    assert grown[(2, "3")] == 1 and sum(grown.values()) == 28 and grown[(1, "a")] == 2
    assert not _merge(spark, table, [(i, "big") for i in range(20)], "large").changes


def test_a_run_that_stops_before_its_record_leaves_the_table_as_it_was(spark, table, monkeypatch):
    before = _rows(table.read())
    with monkeypatch.context() as broken:
        broken.setattr(StoredTable, "_commit", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            _merge(spark, table, [(2, "B")], "second")
    assert _rows(table.read()) == before
    _merge(spark, table, [(2, "B")], "second")
    assert (2, "B") in _rows(table.read()) and len(table.versions()) == 2


def test_a_second_writer_of_the_same_version_is_told(spark, table):
    one = table.current()
    table._commit(1, "one", one.base)
    with pytest.raises(RuntimeError, match="another run"):
        table._commit(1, "other", one.base)
    assert table.current().source == "one"


def test_replaced_tables_keep_earlier_results_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "ads"))
    table.replace(spark.createDataFrame([(1, "a")], SCHEMA), "one")
    old = table.read()
    table.replace(spark.createDataFrame([(2, "b")], SCHEMA), "two")
    assert (_rows(old), _rows(table.read())) == (Counter([(1, "a")]), Counter([(2, "b")]))


def test_nothing_stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "none"), "event_id")
    assert table.versions() == [] and table.refused() is None
    with pytest.raises(ValueError):
        table.read()


def test_jobs_over_one_location_share_their_tables(spark, sf0001, own_folder):
    location = own_folder(sf0001)
    raw = refresh.stage_events(spark, location)
    count = raw.count()
    merged = refresh.upsert_events(spark, location)
    assert _rows(refresh.stage_events(spark, location)) == _rows(merged) != _rows(raw)
    assert raw.count() == count
    refresh.successive_refreshes(spark, location)
    assert _rows(refresh.upsert_events(spark, location)) == _rows(merged)
    refused = refresh.stored_table(spark, location, "ga4_events").refused()
    assert {(r.table_name, r.run) for r in refused.select("table_name", "run").distinct().collect()} == {
        ("ga4_events_increment", 1), ("next_ga4_events_increment", 2)}


def test_refreshed_tables_are_checked_as_each_run_left_them(spark, sf0001, own_folder):
    location = own_folder(sf0001)
    found = {(r.run, r.table_name, r.column_name, r.check_name): r for r in refresh.refreshed_table_checks(spark, location).collect()}
    assert len(found) == 3 * 9
    for r in refresh.run_data_tests(spark, location).where("table_name like 'stage%'").collect():
        assert found[0, r.table_name, r.column_name, r.check_name].failures == r.failures
    deals = refresh.stored_table(spark, location, "hubspot_deals")
    for run, version in enumerate(deals.versions()):
        rows = [r.deal_id for r in deals.read(version).collect()]
        repeated = sum(n > 1 for n in Counter(rows).values())
        check = found[run, "stage_deals", "deal_id", "unique"]
        assert (check.table_rows, check.failures, check.passed) == (len(rows), repeated, repeated == 0)
