"""Column expressions shared by the attribution models.

Every function here returns a ``pyspark.sql.Column`` built only from
built-in Spark functions, so it stays inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.options import SOURCE_TYPE_RULES, TOUCH_CATEGORY_RULES

MILLIS_PER_DAY = 86_400_000
# Days since 1970-01-01 of the first and last date there is: 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL divisor.

    Both sides are cast to double first so that decimal and integer inputs give
    the same type and ANSI mode never raises on a zero divisor.
    """
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def cost_per_click(cost: str | Column = "cost", clicks: str | Column = "clicks") -> Column:
    """Spend divided by clicks; NULL when clicks is 0 or NULL or cost is NULL."""
    return safe_divide(cost, clicks)


def _label_by_membership(value: Column, rules: Mapping[str, Iterable[str]], default: str) -> Column:
    """``CASE WHEN value IN (...) THEN label ... ELSE default END``; first rule wins."""
    expr = None
    for label, members in rules.items():
        cond = value.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_source(medium: str | Column = "traffic_source_medium",
                    rules: Mapping[str, Iterable[str]] = SOURCE_TYPE_RULES) -> Column:
    """Traffic type from the exact medium: 'paid', 'organic' or 'other'.

    Matching is exact, so case variants and NULL fall to 'other'.
    """
    return _label_by_membership(col_of(medium), rules, "other")


def classify_touch(event_name: str | Column = "event_name",
                   rules: Mapping[str, Iterable[str]] = TOUCH_CATEGORY_RULES) -> Column:
    """Touch category from the exact event name; anything unlisted is 'other'."""
    return _label_by_membership(col_of(event_name), rules, "other")


def epoch_day_of_millis(millis: str | Column) -> Column:
    """Whole days since 1970-01-01 of an epoch-millisecond value, floored.

    Pure integer arithmetic, so it does not depend on the session time zone.
    """
    m = col_of(millis)
    day = F.lit(MILLIS_PER_DAY)
    return F.call_function("div", m - F.pmod(m, day), day)


def event_date(millis: str | Column = "event_timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond timestamp, taken literally.

    A value recorded in seconds is not repaired; NULL stays NULL, and so does a
    value that lies outside the years 1 to 9999, which no date can hold.
    """
    day = epoch_day_of_millis(millis)
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))


def is_won(stage: str | Column = "deal_stage", won_stage: str = "closed_won") -> Column:
    """1 when the stage equals ``won_stage`` exactly, otherwise 0 (NULL gives 0)."""
    return F.when(col_of(stage) == F.lit(won_stage), F.lit(1)).otherwise(F.lit(0)).cast("int")


def window_floor(deal_closed: str | Column, lookback_days: int) -> Column:
    """First day of a deal's lookback window: ``deal_closed - lookback_days``."""
    return F.date_sub(col_of(deal_closed), lookback_days)


def window_after(previous_close: str | Column, floor: str | Column) -> Column:
    """Exclusive lower bound of a deal's window: the previous close, else the floor."""
    return F.coalesce(col_of(previous_close), col_of(floor))


def like_pattern_containing(name: str | Column) -> Column:
    """LIKE pattern ``'%' || lower(name) || '%'`` in which a backslash is literal.

    Spark's LIKE treats a backslash as the escape character, so each one in the
    name is doubled; ``%`` and ``_`` in the name remain wildcards. A NULL name
    gives a NULL pattern, which matches nothing.
    """
    lowered = F.replace(F.lower(col_of(name)), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), lowered, F.lit("%"))


def name_matches_source(source: str | Column, campaign_name: str | Column) -> Column:
    """True when the lower-cased source fits the lower-cased campaign name inside wildcards."""
    return F.like(F.lower(col_of(source)), like_pattern_containing(campaign_name))


def exact_sum_as_double(value: str | Column) -> Column:
    """Sum of a double column that does not depend on row order.

    Each value is fixed to 18 decimal places and summed as a decimal, whose
    addition is exact, so every partitioning and ordering gives the same total.
    """
    return F.sum(col_of(value).cast("decimal(38,18)")).cast("double")
