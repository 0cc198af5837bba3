"""Where the link between won revenue and marketing is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.journey import touch_timeline
from touchcredit.operators.sequencing import null_safe_join


def won_revenue_coverage(windows: DataFrame, contacts: DataFrame, events: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Distinct won deals and their revenue by the first step of the chain that fails.

    Each step is looked up in a set of keys (contacts, client ids with events, contacts with
    paid touches per day), so no pair of contact and event is ever formed.
    ``windows`` are the windows of all won deals; ``day_counts`` the paid touches per
    contact and day.
    """
    reached = touch_timeline(windows, day_counts).where("is_deal and inside").select("deal.deal_id").distinct()
    clients = events.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("ga_user_id")).distinct()
    seen = (contacts.select("contact_id", "ga_user_id").distinct()
            .join(clients.withColumn("has_events", F.lit(True)), "ga_user_id", "left")
            .groupBy("contact_id").agg(F.max(F.col("ga_user_id").isNotNull()).alias("has_client"),
                                       F.max(F.coalesce("has_events", F.lit(False))).alias("has_events")))
    paid = day_counts.select("contact_id").distinct().withColumn("has_paid", F.lit(True))
    known = seen.join(paid, "contact_id", "left").where(F.col("contact_id").isNotNull())
    deals = (windows.select("deal_id", "contact_id", "deal_closed", "revenue_amount").dropDuplicates(["deal_id"])
             .join(reached.withColumn("reached", F.lit(True)), "deal_id", "left"))
    steps = null_safe_join(deals, known, ["contact_id"], "left")
    reason = (F.when(F.col("reached"), "attributed")
              .when(F.col("contact_id").isNull(), "no_contact")
              .when(F.col("has_client").isNull(), "unknown_contact")
              .when(~F.col("has_client"), "no_client_id")
              .when(~F.col("has_events"), "no_events")
              .when(F.col("has_paid").isNull(), "no_paid_touch")
              .when(F.col("deal_closed").isNull(), "no_close_date")
              .otherwise("outside_window"))
    return steps.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("revenue_amount").cast("decimal(28,2)").alias("revenue"))
