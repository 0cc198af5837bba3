"""Keep a stored event table current by merging arriving event batches by event_id.

Everything that has arrived since the last run is one micro-batch and one incoming batch:
its NULL and conflicting keys are refused and its usable rows replace the stored rows of
their event_id. A merge adds the batch to the table's change log, so its cost follows the
batch and not the table. Each micro-batch is merged under its number: one that is replayed
after a failure is known already and changes nothing, which makes the result exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators.staging import stage_events
from touchcredit.sources.reader import read_source, source_identity
from touchcredit.sources.schemas import RAW_EVENTS
from touchcredit.sources.storage import workspace
from touchcredit.sources.versions import StoredTable

BATCH = "ga4_events_increment"


def merge_micro_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Merge one micro-batch into the stored event table at ``path``."""
    StoredTable(batch.sparkSession, path, "event_id").merge(stage_events(batch), f"micro-batch {batch_id}", BATCH)


def stream_upsert_events(spark: SparkSession, location: str) -> DataFrame:
    """Merge the arriving event batch files into the staged events as a stream; return the table."""
    root = workspace(spark, "stream-upsert-events", location)
    table = StoredTable(spark, f"{root}/ga4_events", "event_id")
    table.merge(stage_events(read_source(spark, "ga4_events", location)), source_identity(spark, "ga4_events", location), "ga4_events")
    read_source(spark, BATCH, location)  # a missing or mistyped required column ends the job here
    arriving = spark.readStream.schema(RAW_EVENTS).parquet(f"{location}/{{{BATCH}}}.parquet")
    query = (arriving.writeStream
             .foreachBatch(lambda df, batch_id: merge_micro_batch(df, batch_id, table.path))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read()
