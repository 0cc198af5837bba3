"""Laws the attribution obeys on the full test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from touchcredit.options import CORRECTED_OPTIONS
from touchcredit.plans import queries as Q
from touchcredit.plans.chain import AttributionChain, RawSources, StagedTables


def test_each_touch_reaches_at_most_one_deal(spark, sf001):
    assert Q.touch_single_deal_check(spark, sf001).count() == 0


def test_shares_add_up(spark, sf001):
    assert Q.attribution_conservation_check(spark, sf001).count() == 0


def test_corrected_attribution_keeps_all_won_revenue(spark, sf001):
    chain = AttributionChain.from_location(spark, sf001, CORRECTED_OPTIONS)
    attributed = chain.revenue_attribution.agg(F.sum("revenue_attributed")).first()[0]
    won = chain.won_deals.groupBy("deal_id").agg(F.max("revenue_amount").alias("v")).agg(F.sum("v")).first()[0]
    assert attributed == pytest.approx(float(won), rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = RawSources.read(spark, sf001)
    shuffled = RawSources(events=raw.events.repartition(13), contacts=raw.contacts.repartition(3),
                          deals=raw.deals.orderBy(F.rand(5)), google_ads=raw.google_ads,
                          linkedin_ads=raw.linkedin_ads.repartition(2))
    a = AttributionChain(StagedTables.from_raw(raw)).campaign_kpis.collect()
    b = AttributionChain(StagedTables.from_raw(shuffled)).campaign_kpis.collect()
    assert_same_rows(a, b, "campaign_kpis")


def test_sorted_outputs_are_in_order(spark, sf001):
    rows = Q.sort_journey(spark, sf001).select("contact_id", "deal_closed", "touchpoint_order").collect()
    keys = [tuple((v is not None, v) for v in r) for r in rows]
    assert keys == sorted(keys)
    rows = Q.sort_contact_touchpoints(spark, sf001).select("contact_id", "touchpoint_order").collect()
    assert [tuple(r) for r in rows] == sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("name", ["campaign_kpis", "deal_windows", "event_date"])
def test_results_do_not_depend_on_session_time_zone(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(getattr(Q, name)(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for other in results[1:]:
        assert_same_rows(other, results[0], name)
