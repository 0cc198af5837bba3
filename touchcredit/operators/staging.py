"""Staging models: the raw sources selected and renamed, never cleaned.

Staging keeps every raw row, repeats and differing versions included, so the
data checks downstream see the data as it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import cost_per_click, is_won
from touchcredit.options import GOOGLE_ADS, LINKEDIN_ADS, WON_STAGE

STAGED_EVENT_COLUMNS = (
    "event_id", "user_id", "session_id", "event_name", "event_type", "event_timestamp",
    "page_location", "traffic_source_source", "traffic_source_medium", "campaign_id",
    "traffic_source_name",
)

STAGED_CONTACT_COLUMNS = (
    "contact_id", "email", "first_name", "last_name", "date_created", "lifecycle_stage",
    "ga_user_id", "contact_created_timestamp",
)

STAGED_DEAL_COLUMNS = (
    "deal_id", "deal_name", "contact_id", "deal_stage", "deal_stage_entered",
    "deal_closed_timestamp", "revenue_amount", "is_won_deal", "currency",
)


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Web events with their raw columns, one row per raw row."""
    return raw_events.select(*STAGED_EVENT_COLUMNS)


def stage_contacts(raw_contacts: DataFrame) -> DataFrame:
    """CRM contacts; ``created_at`` becomes ``contact_created_timestamp``."""
    return raw_contacts.select(
        "contact_id", "email", "first_name", "last_name", "date_created", "lifecycle_stage",
        "ga_user_id", F.col("created_at").alias("contact_created_timestamp"))


def stage_deals(raw_deals: DataFrame, won_stage: str = WON_STAGE) -> DataFrame:
    """CRM deals with close time and amount renamed and a 0/1 won flag.

    The won flag compares the stage exactly: 'Closed Won' and NULL give 0.
    Currencies are never converted.
    """
    return raw_deals.select(
        "deal_id", "deal_name", "contact_id", "deal_stage", "deal_stage_entered",
        F.col("deal_closed").alias("deal_closed_timestamp"),
        F.col("amount").alias("revenue_amount"),
        is_won("deal_stage", won_stage).alias("is_won_deal"),
        "currency")


def stage_ads(raw_ads: DataFrame, currency: str = "USD") -> DataFrame:
    """One ad platform's campaign spend with cost per click and a fixed currency tag.

    ``cpc`` is NULL instead of an error when clicks are 0 or NULL.
    """
    return raw_ads.select(
        "campaign_id", "campaign_name", "impressions", "clicks", "cost",
        cost_per_click("cost", "clicks").alias("cpc"),
        F.lit(currency).alias("currency"))


def platform_campaigns(staged_ads: DataFrame, platform: str) -> DataFrame:
    """Campaign spend in the shape the attribution join uses, tagged by platform."""
    return staged_ads.select(
        "campaign_id", "campaign_name",
        F.col("cost").alias("total_cost"),
        "clicks",
        cost_per_click("cost", "clicks").alias("cost_per_click"),
        F.lit(platform).alias("ad_platform"))


def union_ad_platforms(google_ads: DataFrame, linkedin_ads: DataFrame) -> DataFrame:
    """Both platforms' campaigns stacked; same names on two platforms stay apart."""
    return (platform_campaigns(google_ads, GOOGLE_ADS)
            .unionByName(platform_campaigns(linkedin_ads, LINKEDIN_ADS)))
