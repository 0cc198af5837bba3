"""Cleaned web events: one row per event, with repaired times and uniform channel names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.staging import STAGED_EVENT_COLUMNS

#: Timestamps in this range are seconds; as milliseconds they would all lie in early 1970.
SECONDS = (1_000_000_000, 99_999_999_999)


def clean_events(events: DataFrame) -> DataFrame:
    """The latest version of every event id, with seconds turned into milliseconds and sources and mediums in lower case.

    Of differing rows of one id, the one with the latest repaired time stays whole; among
    equals, the greatest by its columns as stored. Blank sources and mediums become NULL.
    The greatest row is a grouped maximum, so repeats are dropped before the shuffle.
    """
    repaired = F.when(F.col("event_timestamp").between(*SECONDS), F.col("event_timestamp") * 1000).otherwise(F.col("event_timestamp"))
    latest = events.groupBy("event_id").agg(F.max(F.struct(repaired.alias("repaired"), F.struct(*STAGED_EVENT_COLUMNS).alias("row"))).alias("kept"))
    tidy = lambda c: F.nullif(F.lower(F.trim(F.col(f"kept.row.{c}"))), F.lit("")).alias(c)
    changed = {"event_timestamp": F.col("kept.repaired").alias("event_timestamp"),
               "traffic_source_source": tidy("traffic_source_source"), "traffic_source_medium": tidy("traffic_source_medium")}
    return latest.select(*[changed.get(c, F.col(f"kept.row.{c}")) for c in STAGED_EVENT_COLUMNS])
