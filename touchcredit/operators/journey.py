"""Deal journeys: assign each won deal the touches inside its attribution window.

A contact's won deals are ranked by close time. A deal's window runs from the
later of the previous deal's close date (exclusive) and ``lookback_days``
before its own close (inclusive) up to its close date, so one contact's windows
never overlap and each touch reaches at most one deal. A deal whose window
holds no touch gets one offline row instead.

Because the windows never overlap, a touch can only belong to the first deal that
closes on or after its day. A contact's deals and the days on which it had touches
are therefore put in one order, which the calendar keeps short: the next deal is
carried back to every day, and the last touched day forward to every deal, which
tells the offline deals. Only then do the touches themselves come in, by one join on
contact and day that also brings the offset of their numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import epoch_day_of_millis, window_after, window_floor
from touchcredit.operators.sequencing import BUCKET, ROWS, sequence_number
from touchcredit.options import (LOOKBACK_DAYS, OFFLINE_CAMPAIGN, OFFLINE_MEDIUM, OFFLINE_SOURCE,
                                 OFFLINE_TOUCH_TYPE)

WON_DEAL_COLUMNS = ("deal_id", "deal_name", "contact_id", "deal_closed_timestamp", "revenue_amount",
                    "currency", "is_won_deal")

DEAL_WINDOW_COLUMNS = ("deal_id", "contact_id", "deal_rank", "deal_closed", "previous_deal_close_date",
                       "window_after", "window_floor")

JOURNEY_COLUMNS = (
    "contact_id", "email", "ga_client_id", "session_id", "event_date", "event_name",
    "traffic_source_source", "traffic_source_medium", "touch_type", "campaign_name",
    "touchpoint_order", "deal_id", "deal_name", "deal_closed", "revenue_amount", "currency",
    "deal_rank", "source_type", "touch_category", "touch_campaign_id",
)

# Groups that a contact's deals without any claim to touches are spread over.
IDLE_LANES = 1000


def won_deals(staged_deals: DataFrame) -> DataFrame:
    """Won deals with revenue; zero and negative amounts stay."""
    return (staged_deals
            .where((F.col("is_won_deal") == 1) & F.col("revenue_amount").isNotNull())
            .select(*WON_DEAL_COLUMNS))


def deal_windows(won: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rank each contact's won deals and give each its window bounds.

    Adds ``deal_rank`` (by close time, NULL first, then deal id),
    ``deal_closed`` (the close date), ``previous_deal_close_date`` (close date of
    the deal ranked just before), ``window_floor`` and ``window_after``. Deals
    are split by close day, and the previous close date comes from the
    per-day count table, so a contact with very many deals is not one task.
    """
    dated = won.withColumn("deal_closed", F.to_date("deal_closed_timestamp"))
    ranked = sequence_number(
        dated, ["contact_id"],
        [F.col("deal_closed_timestamp").asc_nulls_first(), F.col("deal_id").asc_nulls_first()],
        bucket=F.col("deal_closed"), name="deal_rank", previous_bucket="previous_deal_close_date")
    floor = window_floor("deal_closed", lookback_days)
    return (ranked
            .withColumn("window_floor", floor)
            .withColumn("window_after", window_after("previous_deal_close_date", floor)))


def touch_timeline(windows: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Deals and days with touches in one order per contact.

    One row per deal of ``windows`` (``is_deal``) and per row of ``day_counts`` (touches per
    contact_id and epoch day). ``deal`` is the row's own deal, or the next one after a day;
    ``inside`` tells whether the day lies in that deal's window, or any touched day in the
    deal's own; ``offset`` counts the contact's touches before the day.
    """
    deal = F.struct("deal_id", "deal_name", "deal_closed", "revenue_amount", "currency", "deal_rank",
                    F.unix_date("window_after").alias("after"), F.unix_date("window_floor").alias("floor"))
    takes_touches = F.coalesce(F.col("contact_id").isNotNull() & F.col("deal_closed").isNotNull()
                               & (F.col("previous_deal_close_date").isNull()
                                  | (F.col("previous_deal_close_date") < F.col("deal_closed"))), F.lit(False))
    # Lane 0 of a contact holds at most one deal and one touch row per day. The other deals
    # get no touch whatever the contact did, so they are spread over lanes of their own.
    deals = windows.select("contact_id", F.when(takes_touches, 0).otherwise(1 + F.pmod(F.xxhash64("deal_id"), F.lit(IDLE_LANES))).alias("__lane"),
                           F.unix_date("deal_closed").cast("long").alias("day"), F.lit(None).cast("long").alias("__rows"), deal.alias("__own"))
    days = day_counts.where(F.col("contact_id").isNotNull()).select(
        "contact_id", F.lit(0).cast("long").alias("__lane"), F.col(BUCKET).alias("day"), F.col(ROWS).alias("__rows"),
        F.lit(None).cast(deals.schema["__own"].dataType).alias("__own"))

    lane = Window.partitionBy("contact_id", "__lane")
    is_deal = F.col("__own").isNotNull()
    # On one day the touches come before the deal, which they still count for.
    forward = lane.orderBy(F.col("day").asc_nulls_first(), is_deal.asc()).rowsBetween(Window.unboundedPreceding, -1)
    backward = lane.orderBy(F.col("day").desc_nulls_last(), is_deal.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (deals.unionByName(days)
              .withColumn("offset", F.coalesce(F.sum("__rows").over(forward), F.lit(0)))
              .withColumn("__last_touch", F.last(F.when(~is_deal, F.col("day")), ignorenulls=True).over(forward))
              .withColumn("deal", F.last("__own", ignorenulls=True).over(backward)))
    last_day = F.when(is_deal, F.when(F.col("__lane") == 0, F.col("__last_touch"))).otherwise(F.col("day"))
    inside = F.coalesce((last_day > F.col("deal.after")) & (last_day >= F.col("deal.floor")), F.lit(False))
    return placed.select("contact_id", "day", "offset", "deal", is_deal.alias("is_deal"), inside.alias("inside"))


def journey_rows(windows: DataFrame, touches: DataFrame, day_counts: DataFrame, keep_offline: bool = False) -> DataFrame:
    """Each won deal with its contact's touches inside its window, or one offline row.

    Offline rows carry NULL touch fields, source and campaign 'offline', medium 'direct',
    touch type 'offline' and order 1; their contact is NULL unless ``keep_offline``. The
    columns are ``JOURNEY_COLUMNS`` and each touch's ``event_id`` and ``event_timestamp``.

    ``windows`` is the output of :func:`deal_windows`; ``touches`` the contacts' paid
    touches, not yet numbered; ``day_counts`` their number per (contact_id, epoch day).
    """
    # What is wanted are the days whose touches have a deal, and the deals that no touch reached.
    wanted = touch_timeline(windows, day_counts).where("inside <> is_deal").select(
        F.col("contact_id").alias("__contact"), F.when(~F.col("is_deal"), F.col("day")).alias("__touch_day"),
        F.col("offset").alias("__offset"), F.col("deal").alias("__deal"))
    touches = touches.withColumn("__bucket", epoch_day_of_millis("event_timestamp"))
    rows = wanted.join(touches, (F.col("__contact") == F.col("contact_id")) & (F.col("__touch_day") == F.col("__bucket")), "left")

    offline = F.col("__touch_day").isNull()
    within = Window.partitionBy("__contact", "__touch_day", F.when(offline, F.col("__deal.deal_id"))).orderBy(
        F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    or_offline = lambda column, value: F.when(offline, F.lit(value)).otherwise(F.col(column)).alias(column)
    contact = F.when(offline, F.col("__contact") if keep_offline else F.lit(None)).otherwise(F.col("contact_id"))
    return rows.select(
        contact.alias("contact_id"), "email", "ga_client_id", "session_id", "event_date", "event_name",
        or_offline("traffic_source_source", OFFLINE_SOURCE), or_offline("traffic_source_medium", OFFLINE_MEDIUM),
        or_offline("touch_type", OFFLINE_TOUCH_TYPE), or_offline("campaign_name", OFFLINE_CAMPAIGN),
        F.when(offline, F.lit(1)).otherwise(F.row_number().over(within) + F.col("__offset")).cast("long").alias("touchpoint_order"),
        "__deal.deal_id", "__deal.deal_name", "__deal.deal_closed", "__deal.revenue_amount", "__deal.currency", "__deal.deal_rank",
        "source_type", "touch_category", "touch_campaign_id", "event_id", "event_timestamp")


def lookback_filter(journey: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                    keep_offline: bool = False) -> DataFrame:
    """Rows whose touch date lies in [close - lookback_days, close], both ends inclusive.

    Offline rows have no date and drop out unless ``keep_offline``.
    """
    inside = F.col("event_date").between(F.date_sub("deal_closed", lookback_days), F.col("deal_closed"))
    return journey.where(inside | F.col("event_date").isNull() if keep_offline else inside)
