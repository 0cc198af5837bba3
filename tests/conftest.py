"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCES = ("ga4_events", "ga4_events_increment", "hubspot_contacts", "hubspot_contacts_increment",
           "hubspot_deals", "hubspot_deals_increment", "google_ads", "linkedin_ads", "next_ga4_events_increment",
           "next_hubspot_contacts_increment", "next_hubspot_deals_increment", "ad_spend_daily", "currency_rates")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("touchcredit-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchcredit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture
def own_folder(tmp_path):
    """A location of one's own for a data folder, so that a test starts without stored tables."""
    def link(location: str) -> str:
        os.symlink(location, tmp_path / "raw")
        return str(tmp_path / "raw")
    return link


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    """A hashable, engine-independent form of one value; floats kept to 10 significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        x = float(value)
        if math.isnan(x):
            return "nan"
        return float(f"{x:.10g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def canonical_rows(rows):
    return [tuple(canonical(v) for v in row) for row in rows]


def assert_same_rows(actual_rows, expected_rows, label=""):
    """Multiset equality of two row lists after canonicalisation."""
    a, e = Counter(canonical_rows(actual_rows)), Counter(canonical_rows(expected_rows))
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected;\n"
                             f"missing {missing}\nextra {extra}")


def assert_same_rows_up_to_ties(actual, expected_result, ordinal, tie_columns, label=""):
    """Equality when rows tied in their ordering may take their positions in either order.

    ``actual`` is a DataFrame and ``expected_result`` a DuckDB result with the
    same columns. Rows are compared without ``ordinal``; then the ordinals are
    compared per tie class, identified by ``tie_columns``, which a swap of tied
    rows leaves unchanged.
    """
    columns = actual.columns
    expected_columns = [d[0] for d in expected_result.description]
    expected = expected_result.fetchall()
    keep = [i for i, c in enumerate(columns) if c != ordinal]
    assert_same_rows([tuple(r[i] for i in keep) for r in actual.collect()],
                     [tuple(r[expected_columns.index(columns[i])] for i in keep) for r in expected],
                     f"{label} without {ordinal}")
    tie = [*tie_columns, ordinal]
    assert_same_rows(actual.select(*tie).collect(),
                     [tuple(r[expected_columns.index(c)] for c in tie) for r in expected],
                     f"{label} {ordinal} per tie class")
