"""Stored runs: repeated merges, folder sources, hot keys and timestamps beyond the calendar."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from touchcredit.functions.expressions import event_date
from touchcredit.operators.reports import channel_funnel
from touchcredit.operators.sequencing import attach_group_totals
from touchcredit.plans import refresh
from touchcredit.sources.reader import read_source
from touchcredit.streaming.stage_stream import stream_stage_events
from touchcredit.streaming.upsert_stream import stream_upsert_events


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_successive_refreshes_start_like_a_single_one(spark, sf0001):
    runs = refresh.successive_refreshes(spark, sf0001).collect()
    assert {r.run for r in runs} == {0, 1, 2}
    assert Counter(tuple(r)[1:] for r in runs if r.run == 1) == _rows(refresh.incremental_refresh(spark, sf0001))


def test_streams_read_folders_like_files(spark, sf0001, tmp_path):
    for name in ("ga4_events", "ga4_events_increment"):
        read_source(spark, name, sf0001).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert _rows(stream_stage_events(spark, str(tmp_path))) == _rows(stream_stage_events(spark, sf0001))
    assert _rows(stream_upsert_events(spark, str(tmp_path))) == _rows(refresh.upsert_events(spark, sf0001))


def test_timestamps_that_no_date_can_hold(spark):
    rows = spark.createDataFrame([(1719000000000000000,), (None,), (-1,), (0,)], "event_timestamp long")
    assert [str(r[0]) for r in rows.select(event_date()).collect()] == ["None", "None", "1969-12-31", "1970-01-01"]


def test_a_hot_key_is_split_when_totals_are_joined_back(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        total = attach_group_totals(rows, ["k"], [F.count("*").alias("n")])
        assert total.where("k = 0").select("n").first()[0] == 42_000
        total.collect()
        assert "skew=true" in total._jdf.queryExecution().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_funnel_counts_sessions_once(spark):
    rows = [("u", "1", "page_view", "google", "cpc"), ("u", "1", "page_view", "google", "cpc"),
            ("u", "2", "purchase", "google", "cpc"), ("v", None, "purchase", "google", "cpc"), ("v", "1", "scroll", None, None)]
    events = spark.createDataFrame(rows, "user_id string, session_id string, event_name string, traffic_source_source string, traffic_source_medium string")
    found = {r.traffic_source_source: (r.sessions, r.purchase_sessions) for r in channel_funnel(events).collect()}
    assert found == {"google": (2, 1), None: (1, 0)}
