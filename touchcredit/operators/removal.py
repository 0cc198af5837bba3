"""Credit campaigns with the won revenue that would be lost without them, judged from won and lost journeys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.storage import cut_lineage

#: Most channels whose journeys are solved as one system of equations (8 bytes per pair of channels).
MOST_CHANNELS = 5_000


def _channel() -> Column:
    return F.struct("traffic_source_source", F.col("touch_campaign_id").alias("campaign_id")).alias("channel")


def journey_touches(touches: DataFrame, journey: DataFrame) -> DataFrame:
    """Every different touch once, with the deal it belongs to, if any, and the journey it is part of.

    ``touches`` are the contacts' paid touches and ``journey`` the output of ``journey_rows``
    on them. A deal's touches form one journey, a contact's touches without a deal another.
    """
    touch = ["contact_id", "event_date", "event_timestamp", "event_id"]
    reached = journey.where(F.col("event_date").isNotNull()).select(*touch, _channel(), "deal_id", "revenue_amount")
    every = touches.select(*touch, _channel(), *[F.lit(None).cast(reached.schema[c].dataType).alias(c) for c in ("deal_id", "revenue_amount")])
    placed = every.unionByName(reached).groupBy(*touch, "channel").agg(
        F.max("deal_id").alias("deal_id"), F.max("revenue_amount").alias("revenue"))
    return placed.withColumn("journey", F.struct("deal_id", F.when(F.col("deal_id").isNull(), F.col("contact_id")).alias("contact_id")))


def journey_steps(touches: DataFrame) -> DataFrame:
    """How often each channel follows each other one: source, target, won and steps.

    A NULL source is the start of a journey; a NULL target is its end, which ``won`` tells
    apart. Touches are put in order day by day and the days joined by their ends, so a
    contact with very many touches does not become one task.
    """
    order = ["event_timestamp", "event_id", "channel"]
    ends = touches.groupBy("journey", "event_date").agg(F.max(F.struct(*order))["channel"].alias("end"))
    days = Window.partitionBy("journey").orderBy("event_date")
    ends = ends.select(F.struct("journey", "event_date").alias("day"), "journey", "end", F.lag("end").over(days).alias("end_before"),
                       F.lead("end").over(days).isNull().alias("is_last"))
    within = Window.partitionBy("day").orderBy(*order)
    steps = touches.select(F.struct("journey", "event_date").alias("day"), *order).join(ends.select("day", "end_before"), "day").select(
        F.coalesce(F.lag("channel").over(within), F.col("end_before")).alias("source"), F.col("channel").alias("target"), F.lit(False).alias("won"))
    last = ends.where("is_last").select(F.col("end").alias("source"), F.lit(None).cast(steps.schema["target"].dataType).alias("target"),
                                        F.col("journey.deal_id").isNotNull().alias("won"))
    return steps.unionByName(last).groupBy("source", "target", "won").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: list[tuple[int | None, int | None, bool, int]], channels: int) -> np.ndarray | None:
    """Share of the chance to win that is lost when each channel leads nowhere; None if nothing is ever won.

    ``steps`` has the columns of :func:`journey_steps`, with channels numbered from 0.
    """
    between, start, won = np.zeros((channels, channels)), np.zeros(channels), np.zeros(channels)
    leaving = np.zeros(channels)
    for source, target, is_won, count in steps:
        if source is None:
            start[target] += count
            continue
        leaving[source] += count
        if target is not None:
            between[source, target] += count
        elif is_won:
            won[source] += count
    if not won.any():
        return None
    visits = np.linalg.inv(np.eye(channels) - between / leaving[:, None])
    start = start / start.sum()
    chance = visits @ (won / leaving)
    # A journey loses its chance where it first meets the channel.
    return (start @ visits) / np.diag(visits) * chance / (start @ chance)


def markov_attribution(touches: DataFrame, journey: DataFrame) -> DataFrame:
    """Per paid channel: deals it touched, its removal effect, and its share of the revenue of all touched deals.

    A channel is a source and a campaign id, of which either may be NULL. Removal effect and
    revenue are NULL where no journey is won. Only the counted steps between channels reach
    the driver; their number depends on the campaigns, not on the touches. More than
    ``MOST_CHANNELS`` channels raise an error.
    """
    placed = cut_lineage(journey_touches(touches, journey))
    deals = placed.groupBy("channel").agg(F.count_distinct("deal_id").alias("deals")).limit(MOST_CHANNELS + 1).collect()
    if len(deals) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} channels")
    number = {row.channel: i for i, row in enumerate(deals)}
    steps = [(number.get(s.source), number.get(s.target), s.won, s.steps) for s in journey_steps(placed).collect()]
    effects = removal_effects(steps, len(deals)) if deals else None
    revenue = placed.where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(F.max("revenue").alias("revenue")).agg(F.sum("revenue")).first()[0]
    rows = [(*row.channel, row.deals, *((None, None) if effects is None else (
        float(effects[i]), float(revenue) * float(effects[i] / effects.sum())))) for i, row in enumerate(deals)]
    return placed.sparkSession.createDataFrame(
        rows, "traffic_source_source string, campaign_id bigint, deals bigint, removal_effect double, revenue double")
