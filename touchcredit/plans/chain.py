"""The attribution model chain, wired from raw inputs to campaign KPIs.

Every model is a lazily built DataFrame; nothing runs until an output is
written or collected, so Catalyst sees the whole chain at once and prunes the
columns and models a given output does not need.

    raw events   -> staged events   -> classified events ----------+
    raw contacts -> staged contacts -> trackable contacts ---------+-> contact touchpoints
    raw deals    -> staged deals    -> won deals -> deal windows --+-> deal journey
    google ads   -> staged google   -+                                   |
    linkedin ads -> staged linkedin -+-> campaigns --------------------> journey with cost
                                                                         -> revenue attribution
                                                                         -> campaign KPIs
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import campaigns as campaign_ops
from touchcredit.operators import journey as journey_ops
from touchcredit.operators import kpis as kpi_ops
from touchcredit.operators import revenue as revenue_ops
from touchcredit.operators import staging
from touchcredit.operators import touchpoints as touch_ops
from touchcredit.options import DEFAULT_OPTIONS, OFFLINE_SOURCE, AttributionOptions
from touchcredit.sources.reader import read_source
from touchcredit.sources.storage import cut_lineage


@dataclass(frozen=True)
class RawSources:
    """The five raw inputs of the chain."""

    events: DataFrame
    contacts: DataFrame
    deals: DataFrame
    google_ads: DataFrame
    linkedin_ads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> RawSources:
        """Read all five sources from Parquet under ``location``, checking their columns."""
        return cls(
            events=read_source(spark, "ga4_events", location),
            contacts=read_source(spark, "hubspot_contacts", location),
            deals=read_source(spark, "hubspot_deals", location),
            google_ads=read_source(spark, "google_ads", location),
            linkedin_ads=read_source(spark, "linkedin_ads", location),
        )


@dataclass(frozen=True)
class StagedTables:
    """The staged models, as stored or as computed."""

    events: DataFrame
    contacts: DataFrame
    deals: DataFrame
    google_ads: DataFrame
    linkedin_ads: DataFrame

    @classmethod
    def from_raw(cls, raw: RawSources, options: AttributionOptions = DEFAULT_OPTIONS) -> StagedTables:
        return cls(
            events=staging.stage_events(raw.events),
            contacts=staging.stage_contacts(raw.contacts),
            deals=staging.stage_deals(raw.deals, options.won_stage),
            google_ads=staging.stage_ads(raw.google_ads),
            linkedin_ads=staging.stage_ads(raw.linkedin_ads),
        )


class StagedSources:
    """The staged models over the raw sources under ``location``; each source is read when first used."""

    def __init__(self, spark: SparkSession, location: str, options: AttributionOptions = DEFAULT_OPTIONS):
        self._read = lambda name: read_source(spark, name, location)
        self._won_stage = options.won_stage

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self._read("ga4_events"))

    @cached_property
    def contacts(self) -> DataFrame:
        return staging.stage_contacts(self._read("hubspot_contacts"))

    @cached_property
    def deals(self) -> DataFrame:
        return staging.stage_deals(self._read("hubspot_deals"), self._won_stage)

    @cached_property
    def google_ads(self) -> DataFrame:
        return staging.stage_ads(self._read("google_ads"))

    @cached_property
    def linkedin_ads(self) -> DataFrame:
        return staging.stage_ads(self._read("linkedin_ads"))


class AttributionChain:
    """All models downstream of the staged tables, for one set of options."""

    def __init__(self, staged: StagedTables | StagedSources, options: AttributionOptions = DEFAULT_OPTIONS):
        self.staged = staged
        self.options = options

    @classmethod
    def from_location(cls, spark: SparkSession, location: str,
                      options: AttributionOptions = DEFAULT_OPTIONS) -> AttributionChain:
        return cls(StagedSources(spark, location, options), options)

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.union_ad_platforms(self.staged.google_ads, self.staged.linkedin_ads)

    @cached_property
    def classified_events(self) -> DataFrame:
        return touch_ops.classify_events(self.staged.events)

    @cached_property
    def marketing_touchpoints(self) -> DataFrame:
        return touch_ops.marketing_touchpoints(self.staged.events)

    @cached_property
    def trackable_contacts(self) -> DataFrame:
        return touch_ops.trackable_contacts(self.staged.contacts)

    @cached_property
    def contact_touchpoints(self) -> DataFrame:
        return touch_ops.contact_touchpoints(self.trackable_contacts, self.classified_events,
                                             self.options.paid_sources, self.options.paid_mediums)

    @cached_property
    def won_deals(self) -> DataFrame:
        return journey_ops.won_deals(self.staged.deals)

    @cached_property
    def deal_windows(self) -> DataFrame:
        return journey_ops.deal_windows(self.won_deals, self.options.lookback_days)

    @cached_property
    def _paid_events(self) -> DataFrame:
        return self.classified_events.where(touch_ops.paid_channel(self.options.paid_sources, self.options.paid_mediums))

    @cached_property
    def paid_contact_touches(self) -> DataFrame:
        """Every paid touch of every contact with its event id and time, not numbered."""
        return touch_ops.stitched_touches(self.trackable_contacts, self._paid_events, counted_by_day=True)

    @cached_property
    def paid_day_counts(self) -> DataFrame:
        """Paid touches per contact and epoch day."""
        return touch_ops.contact_day_counts(self.trackable_contacts, self._paid_events)

    @cached_property
    def journey_rows(self) -> DataFrame:
        """The deal journey with the id and time of every touch."""
        return journey_ops.journey_rows(self.deal_windows, self.paid_contact_touches, self.paid_day_counts,
                                        keep_offline=self.options.keep_offline)

    @cached_property
    def deal_journey(self) -> DataFrame:
        return self.journey_rows.select(*journey_ops.JOURNEY_COLUMNS)

    @cached_property
    def journey_in_window(self) -> DataFrame:
        return journey_ops.lookback_filter(self.deal_journey, self.options.lookback_days,
                                           self.options.keep_offline)

    @property
    def source_domain(self) -> tuple[str, ...]:
        """Every value a journey row's source can hold: the paid sources and the offline tag."""
        return (*self.options.paid_sources, OFFLINE_SOURCE)

    @cached_property
    def journey_with_cost(self) -> DataFrame:
        return campaign_ops.journey_with_cost(self.journey_in_window, self.campaigns,
                                              self.options.campaign_match, self.source_domain)

    @cached_property
    def revenue_attribution(self) -> DataFrame:
        # Attribution reads the costed journey three times (rows, per-deal and
        # per-contact totals), each pruned differently, so the plans cannot share
        # shuffles. The journey is therefore computed once into the session's
        # checkpoint folder, which survives the loss of executors.
        costed = cut_lineage(self.journey_with_cost)
        return revenue_ops.revenue_attribution(costed, self.options.revenue_grain)

    @cached_property
    def campaign_kpis(self) -> DataFrame:
        return kpi_ops.campaign_kpis(self.revenue_attribution, self.options.revenue_grain)

    def models(self) -> dict[str, DataFrame]:
        """The named intermediate and final models, for publishing as views."""
        return {
            "marketing_touchpoints": self.marketing_touchpoints,
            "contact_touchpoints": self.contact_touchpoints,
            "deal_journey": self.deal_journey,
            "journey_with_cost": self.journey_with_cost,
            "revenue_attribution": self.revenue_attribution,
            "campaign_kpis": self.campaign_kpis,
        }
