"""Monthly return on ad spend, with revenue converted to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import exact_sum_as_double, safe_divide

#: Currencies with a rate, and the column of ``currency_rates`` that holds it.
RATE_COLUMNS = {"EUR": "usd_per_eur", "GBP": "usd_per_gbp"}


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (currency, day) the dollars for one unit by the latest rate on or before the day.

    The days are put in one order with the rates and the last known rate is carried forward.
    Both sides have at most one row per currency and day of the calendar. Days before the
    first rate, and currencies without rates, are left out.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("currency"), F.col(column).alias("rate")) for c, column in RATE_COLUMNS.items()]))
    known = rates.select(F.col("date").alias("day"), stacked.alias("r")).select("r.currency", "day", "r.rate").where("rate is not null and day is not null")
    asked = days.select("currency", "day").where(F.col("currency").isin(list(RATE_COLUMNS)) & F.col("day").isNotNull()).distinct()
    order = Window.partitionBy("currency").orderBy("day", F.col("rate").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (known.withColumn("asked", F.lit(False))
            .unionByName(asked.select("currency", "day", F.lit(None).cast("decimal(18,6)").alias("rate"), F.lit(True).alias("asked")))
            .withColumn("rate", F.last("rate", ignorenulls=True).over(order))
            .where("asked and rate is not null").drop("asked"))


def monthly_campaign_returns(attribution: DataFrame, won: DataFrame, spend: DataFrame, rates: DataFrame) -> DataFrame:
    """Spend per campaign and month against the revenue, in US dollars, that its touches of that month earned.

    ``attribution`` holds attributed rows, ``won`` the won deals with their close time.
    Revenue without a usable rate is left out of the sum and counted in ``unconverted_rows``.
    Rows of ``spend`` that are equal in all columns are re-deliveries and count once.
    """
    month = lambda day: F.trunc(day, "month").alias("month")
    # One row per campaign, month and deal; all that follows works on these.
    earned = attribution.where(F.col("ad_platform").isNotNull()).groupBy(
        "campaign_id", month("event_date"), "deal_id", F.upper("currency").alias("currency")).agg(
        exact_sum_as_double("revenue_attributed").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    closes = won.groupBy("deal_id").agg(F.to_date(F.max("deal_closed_timestamp")).alias("day"))
    earned = earned.join(closes, "deal_id", "left")
    rated = earned.join(latest_rates(won.select(F.upper("currency").alias("currency"), F.to_date("deal_closed_timestamp").alias("day")), rates),
                        ["currency", "day"], "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("rate").cast("double"))
    revenue = rated.withColumn("usd", rate).groupBy("campaign_id", "month").agg(
        exact_sum_as_double(F.col("revenue") * F.col("usd")).alias("revenue_usd"), F.count_distinct("deal_id").alias("deals"),
        F.sum(F.when(F.col("usd").isNull(), F.col("rows")).otherwise(0)).alias("unconverted_rows"))
    spent = spend.distinct().groupBy("campaign_id", month("date")).agg(
        F.sum("cost").alias("spend"), F.sum("clicks").alias("clicks"))
    or_zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    both = spent.join(revenue, ["campaign_id", "month"], "full").select(
        "campaign_id", "month", or_zero("spend", "decimal(28,2)"), or_zero("clicks", "long"), or_zero("revenue_usd", "double"),
        or_zero("deals", "long"), or_zero("unconverted_rows", "long"))
    return both.withColumn("return_on_ad_spend", safe_divide("revenue_usd", "spend"))
