"""Data-quality checks and the laws the attribution must obey.

``check_not_null`` and ``check_unique`` return the offending rows or values, so
a check passes exactly when it returns nothing. ``quality_report`` runs many
checks and brings back only one summary row per check: all NULL counts of a
table come from a single scan, and each uniqueness check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL, with all their columns."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


@dataclass(frozen=True)
class ColumnCheck:
    """A declared check: ``check`` is 'not_null' or 'unique'."""

    table_name: str
    column_name: str
    check: str


REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures", "passed")


def quality_report(tables: dict[str, DataFrame], checks: Sequence[ColumnCheck]) -> DataFrame:
    """One row per check: table, column, check name, failures and verdict.

    For not_null, failures counts NULL rows; for unique, it counts distinct
    non-NULL values held by more than one row.
    """
    parts = []
    for table_name, df in tables.items():
        not_null = [c for c in checks if c.table_name == table_name and c.check == "not_null"]
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c.column_name).isNull()).alias(f"__n{i}")
                              for i, c in enumerate(not_null)])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(c.column_name).alias("column_name"), F.col(f"__n{i}").alias("failures"))
                for i, c in enumerate(not_null)]))
            parts.append(counts.select(stacked.alias("__c")).select(
                F.lit(table_name).alias("table_name"), "__c.column_name",
                F.lit("not_null").alias("check_name"), F.col("__c.failures").cast("long").alias("failures")))
        for c in checks:
            if c.table_name == table_name and c.check == "unique":
                parts.append(check_unique(df, c.column_name).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(table_name).alias("table_name"), F.lit(c.column_name).alias("column_name"),
                    F.lit("unique").alias("check_name"), F.col("failures").cast("long")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def shared_client_ids(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Client ids held by two or more distinct contacts, with the identity-join fan-out.

    ``contacts``/``contact_rows`` count holders; ``events`` counts the events of
    the id, and ``pairs`` the rows it adds to the identity join. Events are
    counted per client id before the join, so a very busy id is one row there.
    """
    shared = (contacts.where(F.col("ga_user_id").isNotNull())
              .groupBy("ga_user_id")
              .agg(F.count_distinct("contact_id").alias("contacts"),
                   F.count(F.lit(1)).alias("contact_rows"))
              .where(F.col("contacts") >= 2))
    event_counts = (events.select(F.col("user_id").alias("ga_user_id"))
                    .where(F.col("user_id").isNotNull())
                    .groupBy("ga_user_id").agg(F.count(F.lit(1)).alias("events")))
    return (shared.join(event_counts, on="ga_user_id", how="left")
            .select("ga_user_id", "contacts", "contact_rows",
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
            .withColumn("pairs", F.col("contact_rows") * F.col("events")))


def touch_single_deal_check(journey: DataFrame) -> DataFrame:
    """Touches (contact, touch position) assigned to two or more distinct deals."""
    return (journey.where(F.col("event_date").isNotNull())
            .groupBy("contact_id", "touchpoint_order")
            .agg(F.count_distinct("deal_id").alias("deals"))
            .where(F.col("deals") >= 2))


def _breaches(actual_vs_expected: DataFrame) -> DataFrame:
    tolerance = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("expected")))
    return actual_vs_expected.where(F.abs(F.col("actual") - F.col("expected")) > tolerance)


def per_deal_conservation(attribution: DataFrame, variant: str) -> DataFrame:
    """Deals whose shares do not add up to their revenue."""
    per_deal = (attribution.where(F.col("revenue_amount").isNotNull())
                .groupBy("deal_id")
                .agg(F.max("revenue_amount").cast("double").alias("expected"),
                     F.sum(F.col("revenue_attributed").cast("decimal(38,18)")).cast("double").alias("actual")))
    return _breaches(per_deal.select(F.lit(variant).alias("variant"), "deal_id", "expected", "actual"))


def total_conservation(attribution: DataFrame, won: DataFrame, variant: str) -> DataFrame:
    """Whole-table comparison: all shares against the revenue of every distinct won deal."""
    exact = "decimal(38,18)"
    zero = F.lit(0).cast(exact)
    expected = (won.where(F.col("revenue_amount").isNotNull() & F.col("deal_id").isNotNull())
                .groupBy("deal_id").agg(F.max("revenue_amount").alias("__v"))
                .select(F.col("__v").cast(exact).alias("expected"), zero.alias("actual")))
    actual = attribution.select(zero.alias("expected"), F.col("revenue_attributed").cast(exact).alias("actual"))
    both = expected.unionByName(actual).agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
    return _breaches(both.select(F.lit(variant).alias("variant"), F.lit(None).cast("long").alias("deal_id"),
                                 F.coalesce(F.col("expected"), F.lit(0)).cast("double").alias("expected"),
                                 F.coalesce(F.col("actual"), F.lit(0)).cast("double").alias("actual")))
