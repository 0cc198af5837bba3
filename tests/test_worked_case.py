"""The hand-checked case end to end, with default and with corrected options."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.worked_case import raw_sources
from touchcredit.options import CORRECTED_OPTIONS, DEFAULT_OPTIONS
from touchcredit.plans.chain import AttributionChain, StagedTables


@pytest.fixture(scope="module")
def default_chain(spark):
    return AttributionChain(StagedTables.from_raw(raw_sources(spark)), DEFAULT_OPTIONS)


@pytest.fixture(scope="module")
def corrected_chain(spark):
    return AttributionChain(StagedTables.from_raw(raw_sources(spark), CORRECTED_OPTIONS), CORRECTED_OPTIONS)


def test_classification_and_session_order(default_chain):
    rows = {r.event_id: r for r in default_chain.marketing_touchpoints.collect()}
    expected = {
        1: ("paid", "landing", 1), 2: ("paid", "engagement", 1), 3: ("paid", "conversion", 1),
        4: ("other", "purchase", 1), 5: ("paid", "engagement", 1), 6: ("paid", "engagement", 1),
        7: ("paid", "engagement", 1), 8: ("paid", "landing", 1), 9: ("paid", "other", 2),
        10: ("organic", "engagement", 1), 11: ("paid", "engagement", 1),
    }
    assert {k: (r.source_type, r.touch_category, r.touch_order) for k, r in rows.items()} == expected
    assert all(r.touch_type == r.touch_category and r.ga_client_id == r.user_id for r in rows.values())
    assert str(rows[4].event_date) == "2024-04-01"


def test_contact_touchpoints_default(default_chain):
    rows = default_chain.contact_touchpoints.select("contact_id", "event_date", "touchpoint_order").collect()
    by_contact = defaultdict(list)
    for r in rows:
        by_contact[r.contact_id].append((str(r.event_date), r.touchpoint_order))
    assert sorted(by_contact[1]) == [("2024-01-02", 1), ("2024-01-03", 2), ("2024-02-10", 3),
                                     ("2024-04-01", 4), ("2024-07-02", 5), ("2024-07-03", 6)]
    assert by_contact[2] == [("2024-04-10", 1)]
    assert len(rows) == 7


def test_contact_touchpoints_all_platforms_break_ties_by_event(corrected_chain):
    rows = corrected_chain.contact_touchpoints.where("contact_id = 2").orderBy("touchpoint_order").collect()
    assert [(r.traffic_source_source, r.touchpoint_order) for r in rows] == [("linkedin", 1), ("google", 2)]


def test_deal_windows(default_chain):
    rows = {r.deal_id: r for r in default_chain.deal_windows.collect()}
    assert (rows[101].deal_rank, rows[102].deal_rank, rows[103].deal_rank) == (1, 2, 3)
    assert rows[302].deal_rank == 1 and rows[301].deal_rank == 2
    assert rows[101].previous_deal_close_date is None
    assert str(rows[101].window_after) == "2024-01-02"
    assert str(rows[102].window_after) == "2024-04-01" and str(rows[102].window_floor) == "2024-07-03"
    assert str(rows[103].window_after) == "2024-10-01"
    assert 104 not in rows and 105 not in rows


def test_deal_journey_default(default_chain):
    rows = default_chain.deal_journey.collect()
    assert len(rows) == 8
    offline = sorted(r.deal_id for r in rows if r.traffic_source_source == "offline")
    assert offline == [103, 301, 302]
    for r in rows:
        if r.traffic_source_source == "offline":
            assert r.contact_id is None and r.traffic_source_medium == "direct" and r.touchpoint_order == 1
            assert r.touch_type == "offline" and r.campaign_name == "offline" and r.event_date is None
    touches = sorted((r.deal_id, str(r.event_date)) for r in rows if r.session_id is not None)
    assert touches == [(101, "2024-01-03"), (101, "2024-02-10"), (101, "2024-04-01"),
                       (102, "2024-07-03"), (201, "2024-04-10")]


def test_deal_journey_keep_offline_keeps_contact(spark):
    options = DEFAULT_OPTIONS.with_changes(keep_offline=True)
    chain = AttributionChain(StagedTables.from_raw(raw_sources(spark)), options)
    offline = {r.deal_id: r.contact_id for r in chain.deal_journey.collect() if r.session_id is None}
    assert offline == {103: 1, 301: 3, 302: 3}


def _by_deal(attribution):
    out = defaultdict(list)
    for r in attribution.collect():
        out[r.deal_id].append(r)
    return out


def test_revenue_attribution_default(default_chain):
    deals = _by_deal(default_chain.revenue_attribution)
    assert set(deals) == {101, 102, 201}
    expect = {101: (5, 180.0, 728.571429, 1), 102: (2, 150.0, 728.571429, 0), 201: (2, 200.0, 400.0, 0)}
    for deal_id, (touches, share, aov, offline_rows) in expect.items():
        rows = deals[deal_id]
        assert len(rows) == touches
        assert all(r.num_touches == touches and r.revenue_attributed == pytest.approx(share) for r in rows)
        assert all(r.total_aov == pytest.approx(aov, rel=1e-6) for r in rows)
        assert sum(r.is_offline for r in rows) == offline_rows


def test_revenue_attribution_corrected(corrected_chain):
    deals = _by_deal(corrected_chain.revenue_attribution)
    expect = {101: (3, 300.0, 420.0, 1), 102: (1, 300.0, 420.0, 0), 103: (1, 60.0, 420.0, 1),
              201: (2, 200.0, 400.0, 0), 301: (1, 500.0, 300.0, 1), 302: (1, 100.0, 300.0, 1)}
    assert set(deals) == set(expect)
    for deal_id, (touches, share, aov, offline_rows) in expect.items():
        rows = deals[deal_id]
        assert len(rows) == touches
        assert all(r.revenue_attributed == pytest.approx(share) for r in rows)
        assert all(r.total_aov == pytest.approx(aov) for r in rows)
        assert sum(r.is_offline for r in rows) == offline_rows


def _kpis(chain):
    return {(r.ad_platform, r.campaign_name): r for r in chain.campaign_kpis.collect()}


def test_campaign_kpis_default(default_chain):
    kpis = _kpis(default_chain)
    assert set(kpis) == {("google_ads", "Google"), ("linkedin_ads", "g_o")}
    for key, cost, roas, cpa in ((("google_ads", "Google"), 100, 7.1, 50.0), (("linkedin_ads", "g_o"), 50, 14.2, 25.0)):
        r = kpis[key]
        assert r.total_attributed_revenue == pytest.approx(710)
        assert (r.deals_influenced, float(r.total_influenced_revenue), float(r.total_campaign_cost),
                r.customers_acquired) == (3, 2500.0, cost, 2)
        assert r.return_on_ad_spend == pytest.approx(roas)
        assert r.cost_per_acquisition == pytest.approx(cpa)
        assert r.average_order_value_per_campaign == pytest.approx(833.333333)


def test_campaign_kpis_corrected(corrected_chain):
    kpis = _kpis(corrected_chain)
    assert set(kpis) == {("google_ads", "Google"), ("linkedin_ads", "LinkedIn")}
    g, li = kpis[("google_ads", "Google")], kpis[("linkedin_ads", "LinkedIn")]
    assert (g.total_attributed_revenue, g.deals_influenced, float(g.total_influenced_revenue)) == \
        (pytest.approx(1100), 3, 1600.0)
    assert (g.return_on_ad_spend, g.cost_per_acquisition, g.average_order_value_per_campaign) == \
        (pytest.approx(11), pytest.approx(50), pytest.approx(533.333333))
    assert (li.total_attributed_revenue, li.deals_influenced, float(li.total_influenced_revenue),
            li.customers_acquired) == (pytest.approx(200), 1, 400.0, 1)
    assert (li.return_on_ad_spend, li.cost_per_acquisition, li.average_order_value_per_campaign) == \
        (pytest.approx(2.5), pytest.approx(80), pytest.approx(400))


def test_zero_clicks_give_null_cost_per_click(default_chain):
    cpc = {r.campaign_id: r.cpc for r in default_chain.staged.google_ads.collect()}
    assert cpc == {10: 2.0, 11: None}
    union = {r.campaign_id: r.cost_per_click for r in default_chain.campaigns.collect()}
    assert union[21] == 5.0 and union[20] == 4.0


def test_shares_add_up_per_deal(default_chain, corrected_chain):
    for chain in (default_chain, corrected_chain):
        totals = (chain.revenue_attribution.groupBy("deal_id")
                  .agg(F.sum("revenue_attributed").alias("s"), F.max("revenue_amount").alias("v")).collect())
        assert all(r.s == pytest.approx(float(r.v)) for r in totals)
