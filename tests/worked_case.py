"""A small hand-checked case: three contacts, eight deals, eleven events, four campaigns.

All names, ids and e-mail addresses are made up for the tests. Each row has a
purpose noted beside it; the expected results follow from the attribution
rules and were worked out by hand.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from touchcredit.plans.chain import RawSources
from touchcredit.sources.schemas import RAW_ADS, RAW_CONTACTS, RAW_DEALS, RAW_EVENTS


def millis(text: str) -> int:
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc).timestamp() * 1000)


def moment(text: str | None) -> datetime | None:
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M")


CONTACTS = [
    # contact_id, ga_user_id
    (1, "u1"),
    (2, "u2"),
    (3, None),  # cannot be tracked
]

DEALS = [
    # deal_id, contact_id, stage, closed, amount
    (101, 1, "closed_won", "2024-04-01 10:00", "900"),   # first deal; day -90 is 2024-01-02
    (102, 1, "closed_won", "2024-10-01 10:00", "300"),   # later deal; day -90 is 2024-07-03
    (103, 1, "closed_won", "2024-10-01 15:00", "60"),    # same day as 102: empty window
    (104, 1, "closed_lost", "2024-03-01 10:00", "999"),  # lost: must not cut 101's window
    (105, 1, "closed_won", "2024-03-15 10:00", None),    # no amount: must not cut 101's window
    (201, 2, "closed_won", "2024-05-01 10:00", "400"),   # second customer
    (301, 3, "closed_won", "2024-05-01 10:00", "500"),   # untracked contact
    (302, 3, "closed_won", None, "100"),                 # no close date: ranks first
]

EVENTS = [
    # event_id, user, session, time, name, source, medium, campaign_id
    (1, "u1", "s1", "2024-01-02 09:00", "session_start", "google", "cpc", 10),     # day -90 of a first deal
    (2, "u1", "s2", "2024-01-03 09:00", "page_view", "google", "cpc", 10),         # day -89
    (3, "u1", "s3", "2024-02-10 09:00", "form_submit", "facebook", "paid_social", None),
    (4, "u1", "s4", "2024-04-01 23:00", "purchase", "google", "paid_search", 10),  # later on closing day
    (5, "u1", "s5", "2024-07-02 09:00", "page_view", "google", "cpc", 10),         # day -91 of 102
    (6, "u1", "s6", "2024-07-03 09:00", "page_view", "google", "cpc", 10),         # day -90 of 102
    (7, "u1", None, "2024-02-11 09:00", "page_view", "google", "cpc", 10),         # no session
    (8, "u2", "s1", "2024-04-10 09:00", "session_start", "linkedin", "paid_social", 20),
    (9, "u2", "s1", "2024-04-10 09:00", "scroll", "google", "cpc", 10),            # ties with 8
    (10, "u2", "s2", "2024-04-12 09:00", "page_view", "google", "organic", None),  # not paid
    (11, "u9", "s1", "2024-04-12 09:00", "page_view", "google", "cpc", 10),        # no contact
]

GOOGLE_ADS = [(10, "Google", 50, "100"), (11, "Spring Sale", 0, "40")]
LINKEDIN_ADS = [(20, "LinkedIn", 20, "80"), (21, "g_o", 10, "50")]


def raw_sources(spark: SparkSession) -> RawSources:
    contacts = spark.createDataFrame(
        [(cid, f"c{cid}@mail.test", "First", "Last", date(2023, 1, 1), "Lead", ga, datetime(2023, 1, 1))
         for cid, ga in CONTACTS], RAW_CONTACTS)
    deals = spark.createDataFrame(
        [(did, f"Deal {did}", cid, stage, moment(closed), moment(closed),
          None if amount is None else Decimal(amount), "USD")
         for did, cid, stage, closed, amount in DEALS], RAW_DEALS)
    events = spark.createDataFrame(
        [(eid, user, session, name, "engagement", millis(t), f"https://site.example/p{eid}", source, medium,
          cid, None if cid is None else f"campaign {cid}")
         for eid, user, session, t, name, source, medium, cid in EVENTS], RAW_EVENTS)

    def ads(rows):
        return spark.createDataFrame([(cid, name, 1000, clicks, Decimal(cost)) for cid, name, clicks, cost in rows],
                                     RAW_ADS)

    return RawSources(events=events, contacts=contacts, deals=deals,
                      google_ads=ads(GOOGLE_ADS), linkedin_ads=ads(LINKEDIN_ADS))
