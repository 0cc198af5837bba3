"""Campaign KPIs: return on ad spend, cost per acquisition and order value.

Rows without a matched campaign are dropped only here, after they have taken
their share of deal revenue. Campaign groups are few and large, so every
aggregate combines map-side; the two distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import exact_sum_as_double, safe_divide
from touchcredit.operators.sequencing import null_safe_join

KPI_COLUMNS = (
    "ad_platform", "campaign_name", "total_attributed_revenue", "deals_influenced",
    "total_influenced_revenue", "total_campaign_cost", "customers_acquired", "return_on_ad_spend",
    "cost_per_acquisition", "average_order_value_per_campaign",
)

GROUP = ("ad_platform", "campaign_name")


def matched_touches(attribution: DataFrame) -> DataFrame:
    """Attribution rows that matched a campaign."""
    return attribution.where(F.col("ad_platform").isNotNull())


def campaign_kpis(attribution: DataFrame, revenue_grain: str = "touch") -> DataFrame:
    """One row per (ad_platform, campaign_name) of matched rows.

    Campaign cost is the largest cost in the group, so same-named campaigns
    are not added. Touch grain sums each row's full deal value into influenced
    revenue; deal grain counts each distinct deal once per group. Ratios are
    NULL on a zero or NULL divisor. Currencies are summed unconverted.
    """
    rows = matched_touches(attribution)
    totals = rows.groupBy(*GROUP).agg(
        exact_sum_as_double("revenue_attributed").alias("total_attributed_revenue"),
        F.count_distinct("deal_id").alias("deals_influenced"),
        F.sum("revenue_amount").alias("total_influenced_revenue"),
        F.max("total_cost_campaign").alias("total_campaign_cost"),
        F.count_distinct("contact_id").alias("customers_acquired"))
    if revenue_grain == "deal":
        per_deal = (rows.where(F.col("deal_id").isNotNull())
                    .groupBy(*GROUP, "deal_id").agg(F.max("revenue_amount").alias("__deal_value")))
        influenced = per_deal.groupBy(*GROUP).agg(F.sum("__deal_value").alias("__deal_grain"))
        totals = (null_safe_join(totals, influenced, list(GROUP), how="left")
                  .withColumn("total_influenced_revenue", F.col("__deal_grain"))
                  .drop("__deal_grain"))
    return totals.select(
        *GROUP, "total_attributed_revenue", "deals_influenced", "total_influenced_revenue",
        "total_campaign_cost", "customers_acquired",
        safe_divide("total_attributed_revenue", "total_campaign_cost").alias("return_on_ad_spend"),
        safe_divide("total_campaign_cost", "customers_acquired").alias("cost_per_acquisition"),
        safe_divide("total_influenced_revenue", "deals_influenced").alias("average_order_value_per_campaign"))


COVERAGE_COLUMNS = (
    "ad_platform", "campaign_id", "campaign_name", "total_cost", "clicks", "matched_rows",
    "deals_matched", "attributed_revenue", "unmatched",
)


def campaign_spend_coverage(attribution: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign with the attribution rows, deals and revenue that reached it.

    The KPI report only holds campaigns some touch matched, so spend that no
    touch reached is invisible there. This lists each campaign row of both
    platforms with ``matched_rows`` (attribution rows carrying its platform and
    id), ``deals_matched`` (distinct deals among them), ``attributed_revenue``
    (their summed shares) and ``unmatched`` (no row reached it). Counts are 0
    and revenue 0.0 for an unmatched campaign.

    The attribution rows are reduced per (platform, campaign id) before they
    meet the campaign table, so only one row per campaign is joined.
    """
    reached = (matched_touches(attribution)
               .groupBy("ad_platform", "campaign_id")
               .agg(F.count(F.lit(1)).alias("__rows"),
                    F.count_distinct("deal_id").alias("__deals"),
                    exact_sum_as_double("revenue_attributed").alias("__revenue")))
    spend = campaigns.select("ad_platform", "campaign_id", "campaign_name", "total_cost", "clicks")
    joined = null_safe_join(spend, reached, ["ad_platform", "campaign_id"], how="left")
    return joined.select(
        "ad_platform", "campaign_id", "campaign_name", "total_cost", "clicks",
        F.coalesce(F.col("__rows"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.col("__deals"), F.lit(0)).cast("long").alias("deals_matched"),
        F.coalesce(F.col("__revenue"), F.lit(0.0)).alias("attributed_revenue"),
        F.col("__rows").isNull().alias("unmatched"))
