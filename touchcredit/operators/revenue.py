"""Linear revenue attribution and the per-deal and per-contact figures around it.

Each deal's revenue is split equally over its rows in the costed journey, so a
touch that matched k campaigns holds k shares. Group totals are computed with
map-side-combined aggregations joined back on the key rather than with
partition-wide windows, so a deal or contact with very many rows is reduced
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import exact_sum_as_double, safe_divide
from touchcredit.operators.journey import lookback_filter
from touchcredit.operators.sequencing import attach_group_totals
from touchcredit.options import LOOKBACK_DAYS

ATTRIBUTION_COLUMNS = (
    "contact_id", "deal_id", "deal_rank", "revenue_amount", "currency", "ga_client_id",
    "session_id", "event_date", "event_name", "traffic_source_source", "traffic_source_medium",
    "source_type", "touch_category", "touchpoint_order", "ad_platform", "campaign_id",
    "campaign_name", "total_cost_campaign", "num_touches", "revenue_attributed", "total_aov",
    "is_offline",
)


def touches_per_deal(costed: DataFrame) -> DataFrame:
    """Add ``num_touches``: the number of rows sharing the row's deal id."""
    return attach_group_totals(costed, ["deal_id"], [F.count(F.lit(1)).alias("num_touches")])


def linear_share(revenue: str = "revenue_amount", touches: str = "num_touches") -> F.Column:
    """Equal share of a deal's revenue per row, as a double."""
    return safe_divide(revenue, touches)


def contact_order_value(costed: DataFrame, revenue_grain: str = "touch") -> DataFrame:
    """Per non-NULL contact: ``total_aov`` as the attribution table carries it.

    Touch grain divides the revenue summed over all of the contact's rows by
    the number of those rows with a deal id, so a deal with five rows weighs
    five times. Deal grain sums each distinct deal's revenue once and divides
    by the number of distinct deals.
    """
    rows = costed.where(F.col("contact_id").isNotNull())
    if revenue_grain == "deal":
        per_deal = (rows.where(F.col("deal_id").isNotNull())
                    .groupBy("contact_id", "deal_id").agg(F.max("revenue_amount").alias("__deal_value")))
        totals = per_deal.groupBy("contact_id").agg(
            F.sum("__deal_value").alias("__revenue"), F.count(F.lit(1)).alias("__deals"))
    else:
        totals = rows.groupBy("contact_id").agg(
            F.sum("revenue_amount").alias("__revenue"), F.count("deal_id").alias("__deals"))
    return totals.select("contact_id", safe_divide("__revenue", "__deals").alias("total_aov"))


def revenue_attribution(costed: DataFrame, revenue_grain: str = "touch") -> DataFrame:
    """Linear attribution with contact AOV and an offline flag.

    ``is_offline`` is 1 when no campaign matched the row, even for a real
    online touch. A NULL contact gets a NULL ``total_aov``.
    """
    shared = touches_per_deal(costed).withColumn("revenue_attributed", linear_share())
    aov = contact_order_value(costed, revenue_grain)
    # Joined on a struct of the key so that a contact with very many rows can be split; see attach_group_totals.
    aov = aov.select(F.struct("contact_id").alias("__contact"), "total_aov")
    flagged = (shared.join(aov, on=F.struct(shared["contact_id"]) == aov["__contact"], how="left")
               .withColumn("is_offline", F.col("ad_platform").isNull().cast("int")))
    return flagged.select(*ATTRIBUTION_COLUMNS)


def deal_revenue_shares(costed: DataFrame) -> DataFrame:
    """One row per deal: revenue, number of rows and the equal share per row."""
    per_deal = costed.groupBy("deal_id").agg(
        F.max("revenue_amount").alias("revenue_amount"),
        F.count(F.lit(1)).alias("num_touches"))
    return per_deal.select("deal_id", "revenue_amount", "num_touches",
                           linear_share().alias("revenue_attributed"))


def contact_aov(costed: DataFrame) -> DataFrame:
    """Per contact (NULL is one group): touch-weighted deal count, revenue and AOV."""
    with_deal = F.col("deal_id").isNotNull()
    per_contact = costed.groupBy("contact_id").agg(
        F.count("deal_id").alias("number_of_deals"),
        F.sum(F.when(with_deal, F.col("revenue_amount"))).alias("total_revenue"))
    return per_contact.select("contact_id", "number_of_deals", "total_revenue",
                              safe_divide("total_revenue", "number_of_deals").alias("total_aov"))


def paid_source_revenue(journey: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Won revenue earned per traffic source, without ad spend.

    Journey rows inside the lookback window each earn their deal's revenue
    divided by the deal's number of such rows; shares are summed per source in
    a way that does not depend on row order.
    """
    rows = lookback_filter(journey, lookback_days, keep_offline=False)
    shared = touches_per_deal(rows).withColumn("__share", linear_share())
    return shared.groupBy("traffic_source_source").agg(
        exact_sum_as_double("__share").alias("attributed_revenue"),
        F.count_distinct("deal_id").alias("deals"),
        F.count(F.lit(1)).alias("touches"))
