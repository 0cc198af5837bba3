"""Reading raw sources with their declared schema."""

from __future__ import annotations

import os

import pytest

from touchcredit.sources.reader import SourceSchemaError, conform_to_schema, read_source
from touchcredit.sources.schemas import RAW_EVENTS


def test_reads_declared_columns(spark, sf0001):
    df = read_source(spark, "ga4_events", sf0001)
    assert df.schema == RAW_EVENTS
    raw = spark.read.parquet(os.path.join(sf0001, "ga4_events.parquet"))
    assert df.count() == raw.count()


def test_missing_optional_column_reads_as_null(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "ga4_events.parquet")).drop("traffic_source_name")
    df = conform_to_schema(raw, RAW_EVENTS, frozenset({"traffic_source_name"}), "ga4_events")
    assert df.schema == RAW_EVENTS
    assert df.where("traffic_source_name IS NOT NULL").count() == 0


def test_missing_required_column_is_named(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "ga4_events.parquet")).drop("session_id")
    with pytest.raises(SourceSchemaError, match="session_id"):
        conform_to_schema(raw, RAW_EVENTS, frozenset({"traffic_source_name"}), "ga4_events")


def test_mistyped_column_is_named(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "ga4_events.parquet"))
    bad = raw.withColumn("event_timestamp", raw["event_timestamp"].cast("string"))
    with pytest.raises(SourceSchemaError, match="event_timestamp"):
        conform_to_schema(bad, RAW_EVENTS, frozenset(), "ga4_events")


def test_narrower_integers_widen_without_change(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "ga4_events.parquet"))
    narrow = raw.withColumn("campaign_id", (raw["campaign_id"] % 1000).cast("int"))
    df = conform_to_schema(narrow, RAW_EVENTS, frozenset(), "ga4_events")
    assert df.schema["campaign_id"].dataType.simpleString() == "bigint"
