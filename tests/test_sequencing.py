"""The split ordinal equals a plain row_number, hot groups and NULL keys included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from touchcredit.operators.sequencing import attach_group_totals, sequence_number


def _rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one key holds about a third of the rows; some keys and times are NULL
        key = "hot" if rng.random() < 0.34 else (None if rng.random() < 0.05 else f"k{rng.randrange(40)}")
        ts = None if rng.random() < 0.03 else rng.randrange(0, 50 * 86_400_000)
        rows.append((key, ts, i))
    return rows


def test_sequence_number_matches_row_number(spark):
    df = spark.createDataFrame(_rows(7), "k string, ts long, id long").repartition(7)
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first()]
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    actual = sequence_number(df, ["k"], order, bucket=F.floor(F.col("ts") / 86_400_000), name="n")
    assert_same_rows(actual.collect(), expected.collect(), "ordinal")


def test_ranged_numbers_match_row_number_and_stay_sorted(spark):
    repeated = _rows(3) + _rows(3, 200) + [("hot", None, None), ("hot", 86_400_000, None), ("hot", 86_400_000, None), (None, 0, 1)]
    df = spark.createDataFrame(repeated, "k string, ts long, id long").repartition(7)
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first()]
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("long"))
    numbered = sequence_number(df, ["k"], order, bucket=F.floor(F.col("ts") / 86_400_000), name="n", ranged_bucket="day")
    actual = numbered.orderBy(*[F.col(c).asc_nulls_first() for c in ("k", "day", "ts")]).drop("day").collect()
    assert_same_rows(actual, expected.collect(), "ordinal")
    nulls_first = lambda value: (value is not None, value)
    places = [(nulls_first(r.k), r.n) for r in actual]
    assert places == sorted(places)
    empty = sequence_number(df.where("false"), ["k"], order, bucket=F.col("ts"), name="n", ranged_bucket="day")
    assert empty.collect() == []


def test_previous_bucket_matches_lag(spark):
    rows = [(k, None if ts is None else ts // 86_400_000, i) for k, ts, i in _rows(11, 1500)]
    df = spark.createDataFrame(rows, "k string, day long, id long")
    order = [F.col("day").asc_nulls_first(), F.col("id").asc_nulls_first()]
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.select("k", "day", "id", F.row_number().over(w).cast("long").alias("n"),
                         F.lag("day").over(w).alias("prev"))
    actual = sequence_number(df, ["k"], order, bucket=F.col("day"), name="n", previous_bucket="prev")
    assert_same_rows(actual.select("k", "day", "id", "n", "prev").collect(), expected.collect(), "lag")


def test_group_totals_match_window_counts(spark):
    df = spark.createDataFrame(_rows(3, 2000), "k string, ts long, id long")
    expected = df.withColumn("c", F.count(F.lit(1)).over(Window.partitionBy("k")))
    actual = attach_group_totals(df, ["k"], [F.count(F.lit(1)).alias("c")])
    assert_same_rows(actual.collect(), expected.collect(), "totals")
