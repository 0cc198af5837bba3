"""Reports over web sessions and contacts beside the attribution models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import classify_source, classify_touch, safe_divide
from touchcredit.operators.touchpoints import paid_channel, trackable_contacts

FUNNEL_STEPS = ("landing", "engagement", "conversion", "purchase")


def contact_touch_fanout(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Per trackable contact: who shares its client id, and its stitched touches before and after the paid filter.

    Touches are counted per client id first and multiplied by the contact's rows, so the
    pairs of the identity join are never formed. A client id without events gives zeros.
    """
    held = trackable_contacts(contacts).groupBy("contact_id", "ga_client_id").agg(F.count(F.lit(1)).alias("__rows"))
    sharing = held.groupBy("ga_client_id").agg(F.count_distinct("contact_id").alias("sharing_contacts"))
    touches = events.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("ga_client_id")).agg(
        F.count(F.lit(1)).alias("__all"), F.count(F.when(paid_channel(), F.lit(1))).alias("__paid"))
    times = lambda count: (F.col("__rows") * F.coalesce(F.col(count), F.lit(0))).cast("long")
    return held.join(sharing, "ga_client_id", "left").join(touches, "ga_client_id", "left").select(
        "contact_id", "ga_client_id", F.coalesce("sharing_contacts", F.lit(0)).alias("sharing_contacts"),
        times("__all").alias("stitched_touches"), times("__paid").alias("paid_touches"))


def channel_funnel(events: DataFrame) -> DataFrame:
    """Per traffic source and medium as stored: sessions, those that reach each step, and the conversion rate.

    A session is a pair of user and session id; events without either take no part. One
    aggregation per session comes first, so repeated events change nothing.
    """
    group = ["traffic_source_source", "traffic_source_medium"]
    touch = classify_touch("event_name")
    sessions = events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).groupBy(*group, "user_id", "session_id").agg(
        *[F.max((touch == step).cast("int")).alias(step) for step in FUNNEL_STEPS])
    counted = sessions.groupBy(*group).agg(F.count(F.lit(1)).alias("sessions"), *[
        F.sum(step).cast("long").alias(f"{step}_sessions") for step in FUNNEL_STEPS])
    return counted.select(*group, classify_source("traffic_source_medium").alias("source_type"), "sessions",
                          *[f"{step}_sessions" for step in FUNNEL_STEPS],
                          safe_divide("conversion_sessions", "sessions").alias("conversion_rate"))
