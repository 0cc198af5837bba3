"""What the touches of a deal tell: the path of channels that led to it, and how models share out its revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.expressions import exact_sum_as_double
from touchcredit.sources.storage import cut_lineage

#: Days after which a touch weighs half as much in time-decay attribution.
HALF_LIFE_DAYS = 7

CHANNEL_SEPARATOR = " / "
PATH_SEPARATOR = " > "


def without_repeats(touches: DataFrame) -> DataFrame:
    """The touches whose channel differs from that of the deal's touch before.

    ``touches`` has deal_id, event_date, event_timestamp, event_id and channel, which also
    give the order. A deal's touches are compared day by day; the first of a day is held
    against the last of the day before, taken from one row per deal and day. A deal with
    very many touches therefore does not become one task.
    """
    moment = F.struct("event_timestamp", "event_id", "channel")
    ends = touches.groupBy("deal_id", "event_date").agg(F.max(moment)["channel"].alias("end"))
    ends = ends.select(F.struct("deal_id", "event_date").alias("__day"),
                       F.lag("end").over(Window.partitionBy("deal_id").orderBy("event_date")).alias("__end_before"))
    keyed = touches.withColumn("__day", F.struct("deal_id", "event_date")).join(ends, "__day")
    before = F.coalesce(F.lag("channel").over(Window.partitionBy("__day").orderBy("event_timestamp", "event_id", "channel")),
                        F.col("__end_before"))
    return keyed.withColumn("__before", before).where(
        F.col("__before").isNull() | (F.col("__before") != F.col("channel"))).select(*touches.columns)


def conversion_paths(journey: DataFrame) -> DataFrame:
    """Per path of channels: the deals it led to, their revenue and the mean days from first touch to close.

    ``journey`` is the output of ``journey_rows``. Repeated touches count once. The text of
    a path is as long as its deal's touches make it.
    """
    channel = F.concat("traffic_source_source", F.lit(CHANNEL_SEPARATOR), "traffic_source_medium").alias("channel")
    touched = journey.where(F.col("event_date").isNotNull())
    # Read twice below; computed once into the checkpoint folder.
    touches = cut_lineage(touched.select("deal_id", "deal_closed", "revenue_amount", "event_date", "event_timestamp", "event_id",
                                         channel).distinct())
    steps = without_repeats(touches.select("deal_id", "event_date", "event_timestamp", "event_id", "channel"))
    in_order = F.sort_array(F.collect_list(F.struct("event_timestamp", "event_id", "channel")))
    paths = steps.groupBy("deal_id").agg(F.array_join(F.transform(in_order, lambda s: s["channel"]), PATH_SEPARATOR).alias("path"))
    deals = touches.groupBy("deal_id").agg(
        F.max("revenue_amount").alias("revenue"),
        F.date_diff(F.max("deal_closed"), F.min("event_date")).alias("days"))
    return paths.join(deals, "deal_id").groupBy("path").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.avg("days").alias("average_days"))


def attribution_model_comparison(journey: DataFrame) -> DataFrame:
    """Won revenue per paid campaign under first-touch, last-touch, linear and time-decay attribution.

    Each model gives every touch of a deal a weight and splits the deal's revenue in
    proportion, so every model adds up to the same revenue. Touches tied in time share alike.
    """
    at = ["deal_id", "event_timestamp"]
    # Touches of one deal, moment and campaign weigh the same and are counted before anything else.
    counted = cut_lineage(journey.where(F.col("event_date").isNotNull()).groupBy(
        *at, "traffic_source_source", F.col("touch_campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("touches"), F.max("revenue_amount").cast("double").alias("revenue"),
        F.max(F.date_diff("deal_closed", "event_date")).alias("days")))
    decay = F.pow(F.lit(0.5), F.col("days") / HALF_LIFE_DAYS)
    moments = counted.groupBy(*at).agg(F.sum("touches").alias("touches"), F.max("days").alias("days"))
    totals = moments.groupBy("deal_id").agg(
        F.min("event_timestamp").alias("first_time"), F.min_by("touches", "event_timestamp").alias("first_total"),
        F.max("event_timestamp").alias("last_time"), F.max_by("touches", "event_timestamp").alias("last_total"),
        F.sum("touches").alias("linear_total"), F.sum(F.col("touches") * decay).alias("decay_total"))
    totals = totals.select(F.struct("deal_id").alias("__deal"), *totals.columns[1:])
    rows = counted.join(totals, F.struct(counted["deal_id"]) == totals["__deal"])
    weight = {
        "first_touch": F.when(F.col("event_timestamp") == F.col("first_time"), F.col("touches") / F.col("first_total")).otherwise(0.0),
        "last_touch": F.when(F.col("event_timestamp") == F.col("last_time"), F.col("touches") / F.col("last_total")).otherwise(0.0),
        "linear": F.col("touches") / F.col("linear_total"),
        "time_decay": F.col("touches") * decay / F.col("decay_total"),
    }
    return rows.groupBy("traffic_source_source", "campaign_id").agg(
        F.count_distinct("deal_id").alias("deals"),
        *[exact_sum_as_double(F.col("revenue") * share).alias(name) for name, share in weight.items()])
