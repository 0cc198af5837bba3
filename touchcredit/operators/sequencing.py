"""Numbering rows within groups, and attaching group totals, without hot tasks.

A plain ``row_number().over(Window.partitionBy(k))`` sorts each group in one
task, so a single group holding a large share of the rows (a shared kiosk
client id, a bot) becomes one enormous task. ``sequence_number`` splits every
group into sub-ranges of its first ordering column (a day, by default), numbers
rows inside each sub-range, and adds the number of rows of all earlier
sub-ranges. The offsets come from a small pre-aggregated count table, so the
result is exactly ``row_number`` while no task holds more than one sub-range.

``attach_group_totals`` replaces aggregate windows (``count(*) over (partition
by k)``) with a map-side-combined ``groupBy`` joined back on the key, so a hot
key is reduced before any shuffle and the join-back can be split by adaptive
execution.

Group keys may be NULL, and NULL must meet NULL as in a window partition. The
joins therefore compare one struct of the key columns, whose equality treats
NULL fields as equal: a plain equi-join that the optimizer can still remove
when nothing from the joined table is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__group_key"
_BUCKET = "__seq_bucket"
_COUNT = "__seq_count"
_OFFSET = "__seq_offset"
_PREV_BUCKET = "__seq_prev_bucket"


def group_key(columns: Sequence[str]) -> Column:
    """One comparable value for a tuple of key columns, NULL fields included."""
    return F.struct(*[F.col(c) for c in columns])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping the left key columns."""
    keyed_right = right.withColumn(_KEY, group_key(keys)).drop(*keys)
    return left.withColumn(_KEY, group_key(keys)).join(keyed_right, on=_KEY, how=how).drop(_KEY)


BUCKET = "bucket"
ROWS = "rows"


def sequence_number(df: DataFrame, by: Sequence[str], order: Sequence[Column], bucket: Column,
                    name: str, previous_bucket: str | None = None,
                    counts: DataFrame | None = None, ranged_bucket: str | None = None) -> DataFrame:
    """Add ``name``: ``row_number()`` over ``by`` ordered by ``order``, as a bigint.

    ``bucket`` must be a coarse, non-decreasing function of the ordering (for
    example the day of the first order column), with NULL where that column is
    NULL; NULL buckets sort first, matching ascending NULLS FIRST ordering.
    NULL values in ``by`` form one group, as in a window partition.

    When ``previous_bucket`` is given, it also adds that column: the bucket of
    the row ranked just before (NULL for the first row), which is exact for
    bucketed values such as dates.

    ``counts`` may supply the count table: columns ``by``, ``bucket`` and
    ``rows``, one row per (group, bucket) of ``df`` with its number of rows.
    A caller that can derive it from a smaller, pre-aggregated input (for
    example from per-day counts taken before a fan-out join) saves computing
    ``df`` a second time; by default it is counted from ``df``.

    ``ranged_bucket`` is for rows that are sorted afterwards. It names a column
    that keeps the bucket, and tasks get ranges of (``by``, bucket), so that a
    sort by ``by`` (NULLs first), this column and the columns of ``order`` needs
    no further shuffle. ``previous_bucket`` is not given then.
    """
    keyed = df.withColumn(_BUCKET, bucket).withColumn(_KEY, group_key([*by, _BUCKET]))
    if counts is None:
        counts = keyed.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
    else:
        counts = counts.select(*by, F.col(BUCKET).alias(_BUCKET), F.col(ROWS).alias(_COUNT))
    across = Window.partitionBy(*by).orderBy(F.col(_BUCKET).asc_nulls_first())
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    if ranged_bucket is not None:
        starts = (counts.select(*by, _BUCKET, F.sum(_COUNT).over(earlier).alias(_OFFSET))
                  .where(F.col(_OFFSET).isNotNull()))
        return _number_in_ranges(keyed.drop(_KEY), starts, by, order, name).withColumnRenamed(_BUCKET, ranged_bucket)
    # One row per key already; grouping on the key states that uniqueness to
    # the optimizer (it cannot see it through the window), at the cost of an
    # aggregation over the small count table.
    offsets = (counts.select(group_key([*by, _BUCKET]).alias(_KEY),
                             F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET),
                             F.lag(_BUCKET, 1).over(across).alias(_PREV_BUCKET))
               .groupBy(_KEY).agg(F.max(_OFFSET).alias(_OFFSET), F.max(_PREV_BUCKET).alias(_PREV_BUCKET)))
    # Every row finds its own (group, bucket) among the offsets, so a left join
    # keeps exactly the input rows; as an outer join to a table unique on the
    # key, it is dropped by the optimizer whenever the ordinal goes unused.
    joined = keyed.join(offsets, on=_KEY, how="left")
    within = Window.partitionBy(_KEY).orderBy(*order)
    position = F.row_number().over(within)
    out = joined.withColumn(name, (position + F.col(_OFFSET)).cast("long"))
    if previous_bucket is not None:
        out = out.withColumn(previous_bucket,
                             F.when(position > 1, F.col(_BUCKET)).otherwise(F.col(_PREV_BUCKET)))
    return out.drop(_KEY, _BUCKET, _OFFSET, _PREV_BUCKET)


def _number_in_ranges(rows: DataFrame, starts: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number ``rows`` by group and bucket, counting on from the offsets in ``starts``.

    A join would deal out all rows once more. Each offset therefore travels as one more row
    of its bucket. Its order columns are NULL, which puts it first: only a group's first
    bucket, which has no offset, holds rows with a NULL there.
    """
    keys = [*by, _BUCKET]
    dealt = (rows.withColumn(_OFFSET, F.lit(None).cast("long"))
             .unionByName(starts, allowMissingColumns=True)
             .repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt.withColumn(name, F.sum(F.coalesce(F.col(_OFFSET), F.lit(1))).over(so_far))
            .where(F.col(_OFFSET).isNull()).drop(_OFFSET))


def attach_group_totals(df: DataFrame, by: Sequence[str], totals: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row of ``df``; NULL keys form one group.

    Equivalent to aggregate windows over ``by`` but computed as a grouped
    aggregation, combined map-side, joined back on the key. The totals are
    grouped on the plain columns and joined on a struct of them, so the join
    shuffles both sides itself; adaptive execution can then split a key that
    holds many rows, which it cannot where the join reuses the aggregation's
    partitioning.
    """
    keyed = df.withColumn(_KEY, group_key(by))
    grouped = df.groupBy(*by).agg(*totals)
    grouped = grouped.select(group_key(by).alias(_KEY), *[c for c in grouped.columns if c not in by])
    return keyed.join(grouped, on=_KEY, how="left").drop(_KEY)
