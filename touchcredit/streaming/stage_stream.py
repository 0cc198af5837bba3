"""Stream web events into a staged, classified event table without repeats.

Arriving Parquet files are read with Structured Streaming. Each micro-batch is
classified, reduced to its distinct rows, and appended only with rows the
table does not hold yet; the table is partitioned by event date, and an exact
repeat always has the same date, so each micro-batch compares against the
partitions of its own dates only. The table itself is the de-duplication state:
no state store grows with the data, and a micro-batch replayed after a failure
finds its already-written rows and skips them. Together with the stream's
checkpoint (which records the files consumed) this gives exactly-once results
however arrivals are split into micro-batches and however often the job stops
and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.expressions import classify_source, classify_touch, event_date
from touchcredit.sources.reader import read_source
from touchcredit.sources.schemas import RAW_EVENTS
from touchcredit.sources.storage import workspace

EVENT_SOURCES = ("ga4_events", "ga4_events_increment")

STAGED_STREAM_SCHEMA = T.StructType(RAW_EVENTS.fields + [
    T.StructField("source_type", T.StringType(), True),
    T.StructField("touch_category", T.StringType(), True),
    T.StructField("event_date", T.DateType(), True),
])

ROW_COLUMNS = tuple(f.name for f in RAW_EVENTS.fields)


def classify_stream_rows(events: DataFrame) -> DataFrame:
    """Raw event columns plus traffic type, touch category and UTC date."""
    return events.select(*ROW_COLUMNS,
                         classify_source("traffic_source_medium").alias("source_type"),
                         classify_touch("event_name").alias("touch_category"),
                         event_date("event_timestamp").alias("event_date"))


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create the empty partitioned table once; an existing table is left alone."""
    (spark.createDataFrame([], STAGED_STREAM_SCHEMA)
     .write.mode("ignore").partitionBy("event_date").parquet(path))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGED_STREAM_SCHEMA).parquet(path)


def append_new_rows(batch: DataFrame, table_path: str) -> None:
    """Append the distinct rows of ``batch`` that ``table_path`` does not already hold.

    Rows are compared on all raw columns with NULL equal to NULL. Only the
    table partitions of the dates present in the batch are read; that date
    list is bounded by the calendar, not by the data. The rows are dealt out in
    date order, so a date fills few files, and a busy date is split between tasks.
    """
    rows = classify_stream_rows(batch.select(*ROW_COLUMNS).distinct())
    staged = read_staged(batch.sparkSession, table_path)
    if not staged.isEmpty():
        dates = [r[0] for r in batch.select(event_date("event_timestamp")).distinct().collect()]
        in_dates = F.col("event_date").isin([d for d in dates if d is not None])
        if None in dates:
            in_dates = in_dates | F.col("event_date").isNull()
        existing = staged.where(in_dates)
        same = F.lit(True)
        for c in (*ROW_COLUMNS, "event_date"):
            same = same & rows[c].eqNullSafe(existing[c])
        rows = rows.join(existing, same, "left_anti")
    (rows.repartitionByRange("event_date", F.xxhash64(*ROW_COLUMNS))
     .write.mode("append").partitionBy("event_date").parquet(table_path))


def start_event_staging(spark: SparkSession, sources: str, table_path: str,
                        checkpoint_path: str, files_per_trigger: int | None = None):
    """Start the streaming query; returns the running ``StreamingQuery``.

    ``sources`` is a path with wildcards that names Parquet files or folders of
    them. Processes every file available now, then stops; rerun it to pick up
    files that arrived since. All of them are one micro-batch, so the table is
    compared once; ``files_per_trigger`` makes smaller ones.
    """
    ensure_table(spark, table_path)
    arriving = spark.readStream.schema(RAW_EVENTS)
    if files_per_trigger is not None:
        arriving = arriving.option("maxFilesPerTrigger", files_per_trigger)
    return (arriving.parquet(sources).writeStream
            .foreachBatch(lambda df, _batch_id: append_new_rows(df, table_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start())


def stream_stage_events(spark: SparkSession, location: str) -> DataFrame:
    """Stream ``ga4_events`` and then ``ga4_events_increment`` into the staged table; return it."""
    root = workspace(spark, "stream-stage-events", location)
    table_path = f"{root}/staged_events"
    for name in EVENT_SOURCES:
        read_source(spark, name, location)  # a missing or mistyped required column ends the job here
    sources = f"{location}/{{{','.join(EVENT_SOURCES)}}}.parquet"
    query = start_event_staging(spark, sources, table_path, f"{root}/_checkpoint")
    query.awaitTermination()
    return read_staged(spark, table_path).select(*(f.name for f in STAGED_STREAM_SCHEMA.fields))
