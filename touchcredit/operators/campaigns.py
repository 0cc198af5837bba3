"""Attach ad campaigns and their spend to deal touches.

Two match rules exist. By name, a campaign matches when the lower-cased
traffic source fits ``'%' || lower(campaign_name) || '%'`` (``%`` and ``_``
are wildcards, a backslash is literal, an empty name matches everything and a
NULL name nothing); a touch matching k campaigns becomes k rows. By id, the
event's campaign id must equal the campaign's id.

The name rule is a pattern join, which no hash or sort join can evaluate. It is
therefore run once per distinct traffic source against the campaign table, and
the small match table is then equi-joined back onto the touches; its cost grows
with distinct sources times campaigns, never with the number of events. In the
attribution chain the sources are the paid-source list plus the offline tag,
a literal of known size, and that side is the one broadcast, so the campaign
table can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import name_matches_source

COSTED_JOURNEY_COLUMNS = (
    "contact_id", "deal_id", "revenue_amount", "currency", "ga_client_id", "session_id",
    "event_date", "event_name", "traffic_source_source", "traffic_source_medium", "source_type",
    "touch_category", "touchpoint_order", "deal_rank", "ad_platform", "campaign_id",
    "campaign_name", "total_cost_campaign", "cost_per_click",
)

AD_COLUMNS = ("ad_platform", "campaign_id", "campaign_name", "total_cost_campaign", "cost_per_click")

# Largest campaign table broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_CAMPAIGNS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_CAMPAIGNS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``.

    The check runs a count, so it is meant for dimension tables such as the
    campaign list, never for event-sized data.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def source_campaign_matches(sources: DataFrame, campaigns: DataFrame,
                            sources_bounded: bool = False) -> DataFrame:
    """Every (distinct source, campaign) pair the name rule matches.

    ``sources`` holds ``traffic_source_source`` values (repeats allowed);
    ``campaigns`` is the union of both platforms. Returns source, ad_platform,
    campaign_id, campaign_name and the campaign's spend columns.

    The pattern join is a nested loop, so one side is broadcast: the sources
    when ``sources_bounded`` says their number is known to be small (a literal
    list), otherwise the campaign table after its size is checked.
    """
    distinct_sources = sources.select("traffic_source_source").where(
        F.col("traffic_source_source").isNotNull()).distinct()
    condition = name_matches_source(F.col("traffic_source_source"), F.col("campaign_name"))
    if sources_bounded:
        return campaigns.join(F.broadcast(distinct_sources), condition, "inner")
    return distinct_sources.join(bounded_broadcast(campaigns), condition, "inner")


def _ad_side(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "ad_platform", "campaign_id", "campaign_name",
        F.col("total_cost").alias("total_cost_campaign"), "cost_per_click")


def match_campaigns_by_name(journey: DataFrame, campaigns: DataFrame,
                            source_domain: Iterable[str] | None = None) -> DataFrame:
    """Left-join each journey row to the campaigns its source matches by name.

    ``source_domain`` lists every value the journey's source column can take,
    when the caller knows it (the paid sources plus the offline marker); the
    pattern join then runs on that literal list. Otherwise the distinct sources
    are taken from the journey itself.
    """
    if source_domain is None:
        matches = source_campaign_matches(journey, campaigns)
    else:
        spark = journey.sparkSession
        domain = spark.createDataFrame([(s,) for s in sorted(set(source_domain))],
                                       "traffic_source_source string")
        matches = source_campaign_matches(domain, campaigns, sources_bounded=True)
    ad_rows = matches.select(F.col("traffic_source_source").alias("__matched_source"),
                             "ad_platform", "campaign_id", "campaign_name",
                             F.col("total_cost").alias("total_cost_campaign"), "cost_per_click")
    # The join key, the traffic source, has only a handful of values, so a
    # shuffle join would send each source's rows to one task. With a known
    # domain the match table holds at most (domain size x campaigns) rows and
    # is broadcast after its size is checked (a count over the campaign table
    # only). Beyond the bound, or when the sources come from the journey itself
    # (counting them would compute the journey an extra time), the join is
    # left to adaptive execution, which broadcasts a small side at run time or
    # splits skewed partitions.
    if source_domain is not None:
        ad_rows = bounded_broadcast(ad_rows)
    joined = journey.drop("campaign_name").join(
        ad_rows, F.col("traffic_source_source") == F.col("__matched_source"), "left")
    return joined.select(*COSTED_JOURNEY_COLUMNS)


def match_campaigns_by_id(journey: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left-join each journey row to the campaigns whose id equals its event's campaign id.

    A NULL id matches nothing; an id on both platforms matches both rows. The
    campaign table is broadcast after its size is checked, so the journey is
    not shuffled at all (its offline rows, all with a NULL id, would otherwise
    share one shuffle partition); beyond the bound both sides shuffle on the id.
    """
    ads = _ad_side(campaigns).withColumnRenamed("campaign_id", "__ad_campaign_id")
    joined = journey.drop("campaign_name").join(
        bounded_broadcast(ads), F.col("touch_campaign_id") == F.col("__ad_campaign_id"), "left")
    return joined.withColumnRenamed("__ad_campaign_id", "campaign_id").select(*COSTED_JOURNEY_COLUMNS)


def journey_with_cost(journey_in_window: DataFrame, campaigns: DataFrame, campaign_match: str = "source_like",
                      source_domain: Iterable[str] | None = None) -> DataFrame:
    """Attach campaign, platform and spend to journey rows already inside the lookback window."""
    if campaign_match == "campaign_id":
        return match_campaigns_by_id(journey_in_window, campaigns)
    return match_campaigns_by_name(journey_in_window, campaigns, source_domain)
