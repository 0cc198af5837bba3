"""Campaign spend coverage on hand-built rows, and the contact day counts against brute force."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from touchcredit.functions.expressions import epoch_day_of_millis
from touchcredit.operators.kpis import campaign_spend_coverage
from touchcredit.operators.sequencing import BUCKET, ROWS
from touchcredit.operators.touchpoints import (classify_events, contact_day_counts, paid_channel,
                                               stitched_touches, trackable_contacts)
from touchcredit.plans.chain import RawSources, StagedTables

CAMPAIGNS = "ad_platform string, campaign_id bigint, campaign_name string, total_cost decimal(18,2), clicks bigint"
ATTRIBUTION = "ad_platform string, campaign_id bigint, deal_id bigint, contact_id bigint, revenue_attributed double"


def test_every_campaign_listed_with_what_reached_it(spark):
    campaigns = spark.createDataFrame([
        ("google_ads", 1, "Brand", Decimal("100.00"), 10),
        ("google_ads", 2, None, Decimal("0.00"), 0),          # no name: the name rule can never match it
        ("linkedin_ads", 1, "Brand", Decimal("50.00"), 5),    # same id on the other platform
        ("linkedin_ads", 3, "Retarget", Decimal("5.00"), 1),
    ], CAMPAIGNS)
    attribution = spark.createDataFrame([
        ("google_ads", 1, 10, 100, 50.0),
        ("google_ads", 1, 10, 100, 50.0),       # a repeated row counts twice, its deal once
        ("google_ads", 1, 11, None, 30.0),
        ("linkedin_ads", 1, 12, 101, 20.0),
        (None, None, 13, 102, 99.0),            # offline row: reaches no campaign
    ], ATTRIBUTION)
    out = campaign_spend_coverage(attribution, campaigns)
    assert out.columns == ["ad_platform", "campaign_id", "campaign_name", "total_cost", "clicks",
                           "matched_rows", "deals_matched", "attributed_revenue", "unmatched"]
    rows = [(r.ad_platform, r.campaign_id, r.matched_rows, r.deals_matched, r.attributed_revenue, r.unmatched)
            for r in out.collect()]
    assert sorted(rows) == [
        ("google_ads", 1, 3, 2, 130.0, False),
        ("google_ads", 2, 0, 0, 0.0, True),
        ("linkedin_ads", 1, 1, 1, 20.0, False),
        ("linkedin_ads", 3, 0, 0, 0.0, True),
    ]


def test_contact_day_counts_equal_counting_the_pairs(spark, odd_dir):
    staged = StagedTables.from_raw(RawSources.read(spark, odd_dir))
    contacts = trackable_contacts(staged.contacts)
    paid = classify_events(staged.events).where(paid_channel())
    brute = (stitched_touches(contacts, paid)
             .groupBy("contact_id", epoch_day_of_millis("event_timestamp").alias(BUCKET))
             .agg(F.count(F.lit(1)).alias(ROWS)))
    fast = contact_day_counts(contacts, paid)
    assert brute.count() > 0
    assert_same_rows(fast.select("contact_id", BUCKET, ROWS).collect(), brute.collect(), "day counts")
