"""The two starter models the data checks also cover.

``literal_rows`` is a two-row table, ``1`` and NULL; ``filter_by_id`` keeps the
rows of a relation whose id equals a value. They exist so the declared checks
have a relation that is known to fail (``literal_rows.id`` is not NULL-free).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession) -> DataFrame:
    """Two rows with an integer ``id``: 1 and NULL, stacked with UNION ALL."""
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    missing = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return one.unionByName(missing)


def filter_by_id(df: DataFrame, id_value: int = 1) -> DataFrame:
    """Rows of ``df`` whose ``id`` equals ``id_value``."""
    return df.where(F.col("id") == F.lit(id_value))
