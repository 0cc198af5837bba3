"""Published queries: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding the raw sources as ``<name>.parquet``.
Every query reads whole tables; none samples, caps or filters by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.functions.expressions import classify_source as source_type_of
from touchcredit.functions.expressions import classify_touch as touch_category_of
from touchcredit.functions.expressions import event_date as event_date_of
from touchcredit.operators import campaigns as campaign_ops
from touchcredit.operators import cleaning, coverage, identity, paths, removal, returns
from touchcredit.operators import journey as journey_ops
from touchcredit.operators import kpis as kpi_ops
from touchcredit.operators import ordering
from touchcredit.operators import quality
from touchcredit.operators import reports
from touchcredit.operators import revenue as revenue_ops
from touchcredit.operators import touchpoints as touch_ops
from touchcredit.options import CORRECTED_OPTIONS, DEFAULT_OPTIONS, AttributionOptions
from touchcredit.plans.chain import AttributionChain
from touchcredit.sources.reader import read_source
from touchcredit.sources.upsert import batch_key_problems


def _chain(spark: SparkSession, location: str, options: AttributionOptions = DEFAULT_OPTIONS) -> AttributionChain:
    return AttributionChain.from_location(spark, location, options)


# ---- sources and staging -------------------------------------------------------------

def read_events(spark: SparkSession, location: str) -> DataFrame:
    """Raw web events with their declared schema, every stored row once per occurrence."""
    return read_source(spark, "ga4_events", location)


def union_ad_platforms(spark: SparkSession, location: str) -> DataFrame:
    """Both platforms' campaigns in one table tagged by platform."""
    return _chain(spark, location).campaigns


# ---- touchpoints ---------------------------------------------------------------------

def marketing_touchpoints(spark: SparkSession, location: str) -> DataFrame:
    """Every event classified, dated and numbered within its session."""
    return _chain(spark, location).marketing_touchpoints


def classify_source(spark: SparkSession, location: str) -> DataFrame:
    """Traffic type of each event from its exact medium."""
    events = read_source(spark, "ga4_events", location)
    return events.select("event_id", "traffic_source_medium",
                         source_type_of("traffic_source_medium").alias("source_type"))


def classify_touch(spark: SparkSession, location: str) -> DataFrame:
    """Touch category of each event from its exact name."""
    events = read_source(spark, "ga4_events", location)
    return events.select("event_id", "event_name", touch_category_of("event_name").alias("touch_category"))


def session_touch_order(spark: SparkSession, location: str) -> DataFrame:
    """Position of each event within its user's session."""
    events = read_source(spark, "ga4_events", location).select(
        "event_id", "user_id", "session_id", "event_timestamp")
    return touch_ops.session_touch_order(events).select(
        "event_id", "user_id", "session_id", "event_timestamp", "touch_order")


def event_date(spark: SparkSession, location: str) -> DataFrame:
    """UTC calendar date of each event's epoch-millisecond timestamp."""
    events = read_source(spark, "ga4_events", location)
    return events.select("event_id", "event_timestamp", event_date_of("event_timestamp").alias("event_date"))


def sort_touchpoints(spark: SparkSession, location: str) -> DataFrame:
    """Classified touchpoints in user, session and time order."""
    events = _chain(spark, location).staged.events
    return ordering.sort_touchpoints(touch_ops.marketing_touchpoints(events, ranged_day="day"), ranged_day="day")


def trackable_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Contacts with a web client id."""
    return _chain(spark, location).trackable_contacts


def stitch_identity(spark: SparkSession, location: str) -> DataFrame:
    """All contact-event pairs sharing a client id."""
    chain = _chain(spark, location)
    return touch_ops.stitch_identity(chain.trackable_contacts, chain.classified_events)


def paid_touches(spark: SparkSession, location: str) -> DataFrame:
    """Contact-event pairs from paid channels."""
    chain = _chain(spark, location)
    paid = chain.classified_events.where(touch_ops.paid_channel(chain.options.paid_sources,
                                                                chain.options.paid_mediums))
    return touch_ops.stitch_identity(chain.trackable_contacts, paid)


def contact_touchpoints(spark: SparkSession, location: str) -> DataFrame:
    """Paid touches per contact, numbered over the contact's whole history."""
    return _chain(spark, location).contact_touchpoints


def contact_touchpoints_all_platforms(spark: SparkSession, location: str) -> DataFrame:
    """Contact touch history with linkedin counted as a paid source."""
    options = DEFAULT_OPTIONS.with_changes(paid_sources=CORRECTED_OPTIONS.paid_sources)
    return _chain(spark, location, options).contact_touchpoints


def sort_contact_touchpoints(spark: SparkSession, location: str) -> DataFrame:
    """Each contact's paid touches in journey order."""
    return ordering.sort_contact_touchpoints(_chain(spark, location).contact_touchpoints)


def shared_client_ids(spark: SparkSession, location: str) -> DataFrame:
    """Client ids held by several contacts, with the identity-join fan-out they cause."""
    return quality.shared_client_ids(read_source(spark, "hubspot_contacts", location),
                                     read_source(spark, "ga4_events", location))


# ---- deals and journeys --------------------------------------------------------------

def won_deals(spark: SparkSession, location: str) -> DataFrame:
    """Won deals carrying revenue."""
    return _chain(spark, location).won_deals


def deal_windows(spark: SparkSession, location: str) -> DataFrame:
    """Rank, previous close and window bounds of each won deal."""
    return _chain(spark, location).deal_windows.select(*journey_ops.DEAL_WINDOW_COLUMNS)


def deal_journey(spark: SparkSession, location: str) -> DataFrame:
    """Touches in each won deal's window, or one offline row."""
    return _chain(spark, location).deal_journey


def deal_journey_keep_offline(spark: SparkSession, location: str) -> DataFrame:
    """Deal journeys whose offline rows keep the deal's contact."""
    return _chain(spark, location, DEFAULT_OPTIONS.with_changes(keep_offline=True)).deal_journey


def sort_journey(spark: SparkSession, location: str) -> DataFrame:
    """Deal journeys by contact, close date and touch position."""
    return ordering.sort_journey(_chain(spark, location).deal_journey)


def touch_single_deal_check(spark: SparkSession, location: str) -> DataFrame:
    """Touches assigned to more than one deal; empty when windows do not overlap."""
    return quality.touch_single_deal_check(_chain(spark, location).deal_journey)


def paid_source_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Won revenue earned per paid traffic source, without ad spend."""
    chain = _chain(spark, location)
    return revenue_ops.paid_source_revenue(chain.deal_journey, chain.options.lookback_days)


# ---- campaigns and attribution -------------------------------------------------------

def source_campaign_matches(spark: SparkSession, location: str) -> DataFrame:
    """Campaigns each distinct traffic source matches by the name rule."""
    chain = _chain(spark, location)
    matches = campaign_ops.source_campaign_matches(chain.staged.events, chain.campaigns)
    return matches.select("traffic_source_source", "ad_platform", "campaign_id", "campaign_name")


def journey_with_cost(spark: SparkSession, location: str) -> DataFrame:
    """Deal touches in the lookback window with matched campaigns and spend (name rule)."""
    return _chain(spark, location).journey_with_cost


def journey_with_cost_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Deal touches with campaigns matched by the event's campaign id."""
    return _chain(spark, location, DEFAULT_OPTIONS.with_changes(campaign_match="campaign_id")).journey_with_cost


def revenue_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Linear attribution with contact AOV and offline flag, default options."""
    return _chain(spark, location).revenue_attribution


def revenue_attribution_corrected(spark: SparkSession, location: str) -> DataFrame:
    """Linear attribution with all four corrections."""
    return _chain(spark, location, CORRECTED_OPTIONS).revenue_attribution


def deal_revenue_shares(spark: SparkSession, location: str) -> DataFrame:
    """Per attributed deal: revenue, row count and equal share."""
    return revenue_ops.deal_revenue_shares(_chain(spark, location).journey_with_cost)


def contact_aov(spark: SparkSession, location: str) -> DataFrame:
    """Per contact: touch-weighted deal count, revenue and average order value."""
    return revenue_ops.contact_aov(_chain(spark, location).journey_with_cost)


def attribution_conservation_check(spark: SparkSession, location: str) -> DataFrame:
    """Deals (and, corrected, the whole table) whose shares miss their revenue."""
    default = _chain(spark, location)
    corrected = _chain(spark, location, CORRECTED_OPTIONS)
    return (quality.per_deal_conservation(default.revenue_attribution, "default")
            .unionByName(quality.per_deal_conservation(corrected.revenue_attribution, "corrected"))
            .unionByName(quality.total_conservation(corrected.revenue_attribution, corrected.won_deals,
                                                    "corrected")))


# ---- KPIs ----------------------------------------------------------------------------

def campaign_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Flagship report: campaign KPIs with default options."""
    return _chain(spark, location).campaign_kpis


def campaign_spend_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Each campaign of both platforms with the touches, deals and revenue that reached it."""
    chain = _chain(spark, location)
    return kpi_ops.campaign_spend_coverage(chain.revenue_attribution, chain.campaigns)


def campaign_kpis_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Campaign KPIs with campaigns matched by the event's campaign id."""
    return _chain(spark, location, DEFAULT_OPTIONS.with_changes(campaign_match="campaign_id")).campaign_kpis


def campaign_kpis_all_platforms(spark: SparkSession, location: str) -> DataFrame:
    """Campaign KPIs with linkedin counted as a paid source."""
    options = DEFAULT_OPTIONS.with_changes(paid_sources=CORRECTED_OPTIONS.paid_sources)
    return _chain(spark, location, options).campaign_kpis


def campaign_kpis_deal_grain(spark: SparkSession, location: str) -> DataFrame:
    """Campaign KPIs counting each deal's value once per campaign group."""
    return _chain(spark, location, DEFAULT_OPTIONS.with_changes(revenue_grain="deal")).campaign_kpis


def campaign_kpis_corrected(spark: SparkSession, location: str) -> DataFrame:
    """Campaign KPIs with all four corrections."""
    return _chain(spark, location, CORRECTED_OPTIONS).campaign_kpis


# ---- checks --------------------------------------------------------------------------

def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Staged contacts without a web client id."""
    return quality.check_not_null(_chain(spark, location).staged.contacts, "ga_user_id")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Web client ids held by more than one staged contact row."""
    return quality.check_unique(_chain(spark, location).staged.contacts, "ga_user_id")


BATCH_KEYS = (
    ("ga4_events_increment", "event_id"),
    ("hubspot_contacts_increment", "contact_id"),
    ("hubspot_deals_increment", "deal_id"),
)


def validate_increment(spark: SparkSession, location: str) -> DataFrame:
    """Incoming batch rows that cannot be merged: NULL keys and conflicting keys."""
    parts = [batch_key_problems(read_source(spark, name, location), key, name) for name, key in BATCH_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contact_touch_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Per contact, its stitched touches before and after the paid filter, and who shares its client id."""
    return reports.contact_touch_fanout(read_source(spark, "hubspot_contacts", location), read_source(spark, "ga4_events", location))


def channel_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Per traffic source and medium, how many sessions land, engage, convert and purchase."""
    return reports.channel_funnel(read_source(spark, "ga4_events", location))


# ---- customers, paths and returns ----------------------------------------------------

def _all_platforms(spark: SparkSession, location: str) -> AttributionChain:
    return _chain(spark, location, DEFAULT_OPTIONS.with_changes(paid_sources=CORRECTED_OPTIONS.paid_sources))


def clean_events(spark: SparkSession, location: str) -> DataFrame:
    """One repaired row per web event, with uniform sources and mediums."""
    return cleaning.clean_events(read_source(spark, "ga4_events", location))


def resolve_identities(spark: SparkSession, location: str) -> DataFrame:
    """The person that each contact is, by shared client ids and emails."""
    return identity.resolve_identities(read_source(spark, "hubspot_contacts", location))


def acquisition_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Revenue of customers over the months after their first purchase, by the paid source that first reached them."""
    chain = _all_platforms(spark, location)
    return identity.acquisition_cohorts(resolve_identities(spark, location), chain.won_deals, chain.paid_contact_touches)


def conversion_paths(spark: SparkSession, location: str) -> DataFrame:
    """Sequences of paid channels that lead to won deals."""
    return paths.conversion_paths(_all_platforms(spark, location).journey_rows)


def attribution_model_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Won revenue per paid campaign under four attribution models."""
    return paths.attribution_model_comparison(_all_platforms(spark, location).journey_rows)


def markov_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Won revenue that would be lost without each paid campaign, judged from won and lost journeys."""
    chain = _all_platforms(spark, location)
    return removal.markov_attribution(chain.paid_contact_touches, chain.journey_rows)


def won_revenue_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Won revenue with a paid touch, and where the link to marketing is lost for the rest."""
    chain = _chain(spark, location)
    return coverage.won_revenue_coverage(chain.deal_windows, chain.staged.contacts, chain.staged.events, chain.paid_day_counts)


def monthly_campaign_returns(spark: SparkSession, location: str) -> DataFrame:
    """Each month's spend per campaign against the revenue in US dollars that its touches earned."""
    chain = _chain(spark, location, CORRECTED_OPTIONS)
    return returns.monthly_campaign_returns(chain.revenue_attribution, chain.won_deals, read_source(spark, "ad_spend_daily", location),
                                            read_source(spark, "currency_rates", location))
