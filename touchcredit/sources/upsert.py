"""Keyed merge of an incoming batch into a stored table.

A batch row is unusable when its key is NULL (it could never be matched again)
or when its key arrives with two or more different contents (nothing says which
one wins). Unusable rows are quarantined with a reason. Every other key is
merged: its stored rows are replaced by the batch version, and stored keys the
batch does not mention stay as they are, repeats included.

Per key, one grouped aggregation yields the row count and the smallest and
largest whole-row value; the key is consistent exactly when the two are equal
with NULLs treated as equal. ``min``/``max`` combine map-side, so the batch is
shuffled once, by key, with at most one partial row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"

_ROW = "__row"
_LO = "__lo"
_HI = "__hi"
_N = "__rows"


def _key_versions(batch: DataFrame, key: str) -> DataFrame:
    """One row per key value (NULL included): row count, lowest and highest row."""
    row = F.struct(*[F.col(c) for c in batch.columns])
    return (batch.groupBy(key)
            .agg(F.count(F.lit(1)).alias(_N), F.min(row).alias(_LO), F.max(row).alias(_HI)))


def batch_key_problems(batch: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys of ``batch`` that cannot be merged.

    One row per (table_name, key_value, reason): ``null_key`` with the number of
    rows whose key is NULL (present only when there are some), and
    ``conflicting_key`` for each key whose rows are not all identical, with the
    number of its rows, repeats included.
    """
    versions = _key_versions(batch, key)
    consistent = versions[_LO].eqNullSafe(versions[_HI])
    reason = (F.when(F.col(key).isNull(), F.lit(NULL_KEY))
              .when(~consistent, F.lit(CONFLICTING_KEY)))
    return (versions
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("long").alias("key_value"),
                    reason.alias("reason"),
                    F.col(_N).cast("long").alias("row_count"))
            .where(F.col("reason").isNotNull()))


def usable_batch_rows(batch: DataFrame, key: str) -> DataFrame:
    """Each usable batch row once: non-NULL key and a single content per key."""
    versions = _key_versions(batch, key)
    ok = versions.where(F.col(key).isNotNull() & versions[_LO].eqNullSafe(versions[_HI]))
    return ok.select(F.col(f"{_LO}.*"))


def quarantined_rows(batch: DataFrame, key: str, table_name: str) -> DataFrame:
    """The batch rows an upsert refuses, each with its table name and reason."""
    problems = batch_key_problems(batch, key, table_name).where(F.col("reason") == CONFLICTING_KEY)
    conflicting = (batch.join(problems.select(F.col("key_value").alias(key)), on=key, how="left_semi")
                   .withColumn("reason", F.lit(CONFLICTING_KEY)))
    null_keyed = batch.where(F.col(key).isNull()).withColumn("reason", F.lit(NULL_KEY))
    return (null_keyed.unionByName(conflicting)
            .withColumn("table_name", F.lit(table_name)))


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by ``key``.

    Result: every existing row whose key matches no usable incoming row,
    unchanged and with its repeats, plus each usable incoming row once.
    Applying the same batch twice gives the same table, and the result does
    not depend on row order. The first run is ``upsert_by_key(empty, rows)``.
    """
    incoming = incoming.select(*existing.columns)
    usable = usable_batch_rows(incoming, key)
    kept = existing.join(usable.select(key), on=key, how="left_anti")
    return kept.unionByName(usable)
