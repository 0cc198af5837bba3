"""The streamed event table: few passes and files, whatever the number of arriving files."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from touchcredit.sources.schemas import RAW_EVENTS
from touchcredit.streaming.stage_stream import read_staged, start_event_staging

DAY = 86_400_000


def _events(spark, first, last):
    """Events made up for the test, over five days and one unknown one."""
    values = {"event_id": F.col("id"), "event_name": F.lit("page_view"),
              "event_timestamp": F.when(F.col("id") % 6 > 0, (F.col("id") % 6 + 19_700) * DAY)}
    return spark.range(first, last).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_EVENTS.fields])


def test_arriving_files_are_staged_together_and_once(spark, tmp_path):
    arrivals, table, progress = (str(tmp_path / name) for name in ("arrivals", "table", "progress"))
    run = lambda: start_event_staging(spark, f"{arrivals}/*", table, progress).awaitTermination()
    _events(spark, 0, 600).unionAll(_events(spark, 0, 100)).repartition(8).write.parquet(f"{arrivals}/first")
    run()
    assert len(glob.glob(f"{progress}/commits/[0-9]*")) == 1
    assert len(glob.glob(f"{table}/*/*.parquet")) <= 6 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r.event_id for r in read_staged(spark, table).collect()) == list(range(600))
    _events(spark, 300, 900).repartition(3).write.parquet(f"{arrivals}/second")
    run()
    assert sorted(r.event_id for r in read_staged(spark, table).collect()) == list(range(900))
