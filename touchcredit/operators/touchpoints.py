"""Touchpoints: classify web events and link them to CRM contacts.

A touch is an event, not a session. Contacts that share a web client id each
receive all of its events (many-to-many, no time condition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.expressions import (classify_source, classify_touch, epoch_day_of_millis,
                                               event_date)
from touchcredit.operators.sequencing import BUCKET, ROWS, sequence_number
from touchcredit.options import DEFAULT_PAID_MEDIUMS, DEFAULT_PAID_SOURCES

#: Contact-event pairs of one client id that a task builds at most, on average.
PAIRS_PER_PART = 500_000

MARKETING_TOUCHPOINT_COLUMNS = (
    "event_id", "user_id", "session_id", "ga_client_id", "event_name", "event_type",
    "event_timestamp", "page_location", "traffic_source_source", "traffic_source_medium",
    "campaign_id", "source_type", "touch_category", "touch_order", "campaign_name",
    "touch_type", "event_date",
)

STITCH_COLUMNS = (
    "contact_id", "email", "contact_created_at", "ga_client_id", "session_id", "event_timestamp",
    "event_name", "traffic_source_source", "traffic_source_medium", "touch_type", "event_date",
)

CONTACT_TOUCHPOINT_COLUMNS = (
    "contact_id", "email", "contact_created_at", "ga_client_id", "session_id", "event_date",
    "event_name", "traffic_source_source", "traffic_source_medium", "touch_type",
    "touchpoint_order", "campaign_name", "source_type", "touch_category", "touch_campaign_id",
)


def classify_events(staged_events: DataFrame) -> DataFrame:
    """Staged events plus client id, campaign name, traffic type, touch category and date.

    ``touch_type`` copies ``touch_category``; ``event_date`` is the UTC day of
    the epoch-millisecond timestamp. No window is involved, so this is a
    narrow, map-only step.
    """
    category = classify_touch("event_name")
    return staged_events.select(
        "*",
        F.col("user_id").alias("ga_client_id"),
        F.col("traffic_source_name").alias("campaign_name"),
        classify_source("traffic_source_medium").alias("source_type"),
        category.alias("touch_category"),
        category.alias("touch_type"),
        event_date("event_timestamp").alias("event_date"),
    )


def _time_order(timestamp: str = "event_timestamp", tiebreak: str = "event_id"):
    return [F.col(timestamp).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]


def session_touch_order(events: DataFrame, ranged_day: str | None = None) -> DataFrame:
    """Add ``touch_order``: position of the event in its (user_id, session_id) group.

    Ordered by timestamp (NULL first), then event id. A user's events without a
    session form one group, as do events without a user. ``ranged_day`` names a
    column for the epoch day and prepares the rows for a sort; see ``sequence_number``.
    """
    return sequence_number(events, ["user_id", "session_id"], _time_order(),
                           bucket=epoch_day_of_millis("event_timestamp"), name="touch_order",
                           ranged_bucket=ranged_day)


def marketing_touchpoints(staged_events: DataFrame, ranged_day: str | None = None) -> DataFrame:
    """Every event classified, dated and numbered within its user's session.

    The events are numbered first, so that the columns derived from them are not
    shuffled. ``ranged_day`` is that of :func:`session_touch_order`, and comes last.
    """
    numbered = classify_events(session_touch_order(staged_events, ranged_day))
    return numbered.select(*MARKETING_TOUCHPOINT_COLUMNS, *([ranged_day] if ranged_day else []))


def trackable_contacts(staged_contacts: DataFrame) -> DataFrame:
    """Contacts carrying a web client id; ``contact_created_at`` is the creation date."""
    return staged_contacts.where(F.col("ga_user_id").isNotNull()).select(
        "contact_id",
        F.col("ga_user_id").alias("ga_client_id"),
        "email",
        F.col("date_created").alias("contact_created_at"),
        "first_name", "last_name")


def client_day_counts(events: DataFrame) -> DataFrame:
    """Events per client id and epoch day."""
    return (events.groupBy(F.col("ga_client_id").alias("__client"), epoch_day_of_millis("event_timestamp").alias(BUCKET))
            .agg(F.count(F.lit(1)).alias("__events")))


def busy_clients(contacts: DataFrame, events: DataFrame, counted_by_day: bool = False) -> DataFrame:
    """Client ids with more than ``PAIRS_PER_PART`` contact-event pairs, and into how many parts to deal their events.

    Both tables are counted per client id first. The result has at most one row
    for every ``PAIRS_PER_PART`` pairs that the identity join returns.
    ``counted_by_day`` tells that the same query also uses :func:`contact_day_counts`
    of these events; the counts per day are then added up, so that Spark reads and
    counts the events once for both.
    """
    holders = contacts.groupBy(F.col("ga_client_id").alias("__busy")).agg(F.count(F.lit(1)).alias("__contacts"))
    if counted_by_day:
        sent = client_day_counts(events).groupBy(F.col("__client").alias("__busy")).agg(F.sum("__events").alias("__events"))
    else:
        sent = events.groupBy(F.col("ga_client_id").alias("__busy")).agg(F.count(F.lit(1)).alias("__events"))
    pairs = F.col("__contacts") * F.col("__events")
    return (sent.join(holders, "__busy").where(pairs > PAIRS_PER_PART)
            .select("__busy", F.least("__events", F.ceil(pairs / PAIRS_PER_PART)).alias("__parts")))


def stitched_touches(contacts: DataFrame, classified_events: DataFrame, counted_by_day: bool = False) -> DataFrame:
    """Every (trackable contact row, event row) pair with equal client id, all columns kept.

    An inner equi-join on the exact client id. The events of a client id with
    very many pairs (a shared kiosk) are dealt into parts, and its contacts meet
    each part, so that no task builds all of its pairs. ``counted_by_day`` is
    that of :func:`busy_clients`.
    """
    busy = F.broadcast(busy_clients(contacts, classified_events, counted_by_day))
    parts = F.coalesce("__parts", F.lit(1))
    events = classified_events.select(
        "event_id", F.col("ga_client_id").alias("__client"), "session_id", "event_timestamp",
        "event_name", "traffic_source_source", "traffic_source_medium", "touch_type",
        "event_date", "campaign_name", "source_type", "touch_category",
        F.col("campaign_id").alias("touch_campaign_id"))
    events = events.join(busy, F.col("__client") == F.col("__busy"), "left").withColumn(
        "__event_part", F.pmod(F.xxhash64("event_id", "session_id", "event_timestamp"), parts)).drop("__busy", "__parts")
    holders = contacts.join(busy, F.col("ga_client_id") == F.col("__busy"), "left").select(
        "contact_id", "email", "contact_created_at", "ga_client_id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("__part"))
    joined = holders.join(events, (F.col("ga_client_id") == F.col("__client")) & (F.col("__part") == F.col("__event_part")), "inner")
    return joined.drop("__client", "__part", "__event_part")


def stitch_identity(contacts: DataFrame, classified_events: DataFrame) -> DataFrame:
    """Contact-event pairs in the published column set."""
    return stitched_touches(contacts, classified_events).select(*STITCH_COLUMNS)


def paid_channel(sources: Sequence[str] = DEFAULT_PAID_SOURCES,
                 mediums: Sequence[str] = DEFAULT_PAID_MEDIUMS):
    """Predicate of a paid touch: a session, an exact paid medium and an exact paid source."""
    return (F.col("session_id").isNotNull()
            & F.col("traffic_source_medium").isin(list(mediums))
            & F.col("traffic_source_source").isin(list(sources)))


def paid_touches(stitched: DataFrame, sources: Sequence[str] = DEFAULT_PAID_SOURCES,
                 mediums: Sequence[str] = DEFAULT_PAID_MEDIUMS) -> DataFrame:
    """Stitched pairs from paid channels; the predicate reaches the event scan."""
    return stitched.where(paid_channel(sources, mediums))


def contact_touch_order(touches: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Add ``touchpoint_order``: position in the contact's whole paid history.

    ``counts`` optionally gives the touches per (contact_id, bucket) with
    bucket the epoch day of the timestamp, in column ``rows``.
    """
    return sequence_number(touches, ["contact_id"], _time_order(),
                           bucket=epoch_day_of_millis("event_timestamp"), name="touchpoint_order",
                           counts=counts)


def contact_day_counts(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Stitched touches per (contact_id, epoch day), without building the pairs.

    Events are counted per (client id, day) first, map-side combined, and only
    those counts meet the contacts; summing over a contact's rows gives what
    counting the joined pairs would, copies of a contact included.
    """
    linked = contacts.select("contact_id", "ga_client_id").join(
        client_day_counts(events), F.col("ga_client_id") == F.col("__client"), "inner")
    return linked.groupBy("contact_id", BUCKET).agg(F.sum("__events").alias(ROWS))


def contact_touchpoints(contacts: DataFrame, classified_events: DataFrame,
                        sources: Sequence[str] = DEFAULT_PAID_SOURCES,
                        mediums: Sequence[str] = DEFAULT_PAID_MEDIUMS) -> DataFrame:
    """Paid touches linked to contacts and numbered across each contact's history.

    The paid filter runs on the event side before the identity join, so only
    paid events are shuffled; numbering counts only kept rows. The per-day
    count table the numbering needs is taken from event counts, so the
    identity join is computed once.
    """
    paid_events = classified_events.where(paid_channel(sources, mediums))
    touches = stitched_touches(contacts, paid_events)
    counts = contact_day_counts(contacts, paid_events)
    return contact_touch_order(touches, counts).select(*CONTACT_TOUCHPOINT_COLUMNS)
