"""The identity join with a client id that most events carry."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from touchcredit.operators import touchpoints
from touchcredit.sources.schemas import RAW_EVENTS


def test_busy_client_is_split_between_tasks(spark, monkeypatch):
    monkeypatch.setattr(touchpoints, "PAIRS_PER_PART", 100, raising=False)
    # Contacts and events made up for the test: 3 contacts share a kiosk, one row comes twice, one client id is its contact's own.
    contacts = spark.createDataFrame([(1, "kiosk"), (2, "kiosk"), (2, "kiosk"), (3, "own"), (4, "silent")], "contact_id long, ga_client_id string").select(
        "*", F.lit("a@example.com").alias("email"), F.current_date().alias("contact_created_at"))
    values = {"event_id": F.col("id"), "event_timestamp": F.col("id") * 1000,
              "user_id": F.when(F.col("id") < 900, "kiosk").when(F.col("id") < 950, "own").when(F.col("id") < 975, "stranger")}
    events = touchpoints.classify_events(spark.range(1000).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_EVENTS.fields]))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = touchpoints.stitched_touches(contacts, events).select("contact_id", "event_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = Counter((c, e) for c in (1, 2, 2) for e in range(900)) + Counter((3, e) for e in range(900, 950))
    assert Counter((r.contact_id, r.event_id) for r in rows) == expected
    assert max(Counter(r.task for r in rows).values()) < len(rows) / 2
