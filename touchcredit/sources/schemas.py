"""Declared schemas of the raw inputs.

Every field is nullable so that the data checks can see bad rows. Columns in
``OPTIONAL_COLUMNS`` may be absent from a source and then read as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP_NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_EVENTS = _struct(
    ("event_id", LONG),
    ("user_id", STRING),
    ("session_id", STRING),
    ("event_name", STRING),
    ("event_type", STRING),
    ("event_timestamp", LONG),
    ("page_location", STRING),
    ("traffic_source_source", STRING),
    ("traffic_source_medium", STRING),
    ("campaign_id", LONG),
    ("traffic_source_name", STRING),
)

RAW_CONTACTS = _struct(
    ("contact_id", LONG),
    ("email", STRING),
    ("first_name", STRING),
    ("last_name", STRING),
    ("date_created", DATE),
    ("lifecycle_stage", STRING),
    ("ga_user_id", STRING),
    ("created_at", TIMESTAMP_NTZ),
)

RAW_DEALS = _struct(
    ("deal_id", LONG),
    ("deal_name", STRING),
    ("contact_id", LONG),
    ("deal_stage", STRING),
    ("deal_stage_entered", TIMESTAMP_NTZ),
    ("deal_closed", TIMESTAMP_NTZ),
    ("amount", MONEY),
    ("currency", STRING),
)

RAW_ADS = _struct(
    ("campaign_id", LONG),
    ("campaign_name", STRING),
    ("impressions", LONG),
    ("clicks", LONG),
    ("cost", MONEY),
)

RAW_DAILY_SPEND = _struct(
    ("campaign_id", LONG),
    ("date", DATE),
    ("cost", MONEY),
    ("clicks", LONG),
)

RAW_RATES = _struct(
    ("date", DATE),
    ("usd_per_eur", T.DecimalType(18, 6)),
    ("usd_per_gbp", T.DecimalType(18, 6)),
)

# Source name -> declared schema. Incoming batches share their table's schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ga4_events": RAW_EVENTS,
    "hubspot_contacts": RAW_CONTACTS,
    "hubspot_deals": RAW_DEALS,
    "google_ads": RAW_ADS,
    "linkedin_ads": RAW_ADS,
    "ga4_events_increment": RAW_EVENTS,
    "hubspot_contacts_increment": RAW_CONTACTS,
    "hubspot_deals_increment": RAW_DEALS,
    "ad_spend_daily": RAW_DAILY_SPEND,
    "currency_rates": RAW_RATES,
}

# Columns a source may lack; they are read as NULL of the declared type.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "ga4_events": frozenset({"traffic_source_name"}),
    "ga4_events_increment": frozenset({"traffic_source_name"}),
}

# Columns that identify one entity in each keyed source.
ENTITY_KEYS: dict[str, str] = {
    "ga4_events": "event_id",
    "hubspot_contacts": "contact_id",
    "hubspot_deals": "deal_id",
}

#: The batch after each incoming batch has the same columns.
for _name in [n for n in SOURCE_SCHEMAS if n.endswith("_increment")]:
    SOURCE_SCHEMAS[f"next_{_name}"] = SOURCE_SCHEMAS[_name]
    OPTIONAL_COLUMNS[f"next_{_name}"] = OPTIONAL_COLUMNS.get(_name, frozenset())
