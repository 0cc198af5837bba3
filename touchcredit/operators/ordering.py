"""Final sorts for delivery.

Models stay unsorted while they feed other models; these sorts are applied
only to delivered output. A global sort range-partitions by the sort keys, so
it is distributed rather than gathered into one task. NULLs come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ascending(df: DataFrame, *columns: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def sort_touchpoints(touchpoints: DataFrame, ranged_day: str | None = None) -> DataFrame:
    """Classified touchpoints by user, session and time.

    ``ranged_day`` names the column with the day of the time, if the touchpoints were
    numbered with one. Sorting by it before the time gives the same order and uses the
    ranges that the tasks hold already. The column is not returned.
    """
    if ranged_day is None:
        return _ascending(touchpoints, "user_id", "session_id", "event_timestamp")
    return _ascending(touchpoints, "user_id", "session_id", ranged_day, "event_timestamp").drop(ranged_day)


def sort_contact_touchpoints(contact_touchpoints: DataFrame) -> DataFrame:
    """Each contact's paid touches in journey order."""
    return _ascending(contact_touchpoints, "contact_id", "touchpoint_order")


def sort_journey(journey: DataFrame) -> DataFrame:
    """Deal journeys by contact, close date and touch position."""
    return _ascending(journey, "contact_id", "deal_closed", "touchpoint_order")
