"""Shape of the physical plans: no cartesian products or Python stages, pushed filters, pruned reads."""

from __future__ import annotations

from touchcredit.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(Q.campaign_kpis(spark, sf001))
    for forbidden in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert forbidden not in plan


def test_paid_filter_reaches_the_event_scan(spark, sf001):
    plan = _plan(Q.contact_touchpoints(spark, sf001))
    scans = [line for line in plan.splitlines() if "ga4_events.parquet" in line]
    assert scans
    for event_scan in scans:
        assert "PushedFilters: [IsNotNull(session_id), In(traffic_source_medium" in event_scan
        columns = event_scan.split("Batched")[0]
        assert "page_location" not in columns and "event_type" not in columns


def test_pattern_join_broadcasts_the_source_list(spark, sf001):
    plan = _plan(Q.journey_with_cost(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan


def test_unused_ordinal_is_pruned(spark, sf001):
    from touchcredit.operators.touchpoints import classify_events, session_touch_order
    from touchcredit.sources.reader import read_source
    events = classify_events(read_source(spark, "ga4_events", sf001))
    plan = _plan(session_touch_order(events).select("event_id", "source_type"))
    assert "Window" not in plan and "Join" not in plan


def test_source_join_broadcasts_the_checked_match_table(spark, sf001):
    plan = _plan(Q.journey_with_cost(spark, sf001))
    joins = [line for line in plan.splitlines() if "__matched_source" in line and "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_campaign_id_join_broadcasts_the_checked_campaign_table(spark, sf001):
    plan = _plan(Q.journey_with_cost_by_id(spark, sf001))
    joins = [line for line in plan.splitlines() if "__ad_campaign_id" in line and "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_sorted_touchpoints_are_dealt_out_once(spark, sf001):
    plan = _plan(Q.sort_touchpoints(spark, sf001))
    assert "Join" not in plan
    assert plan.count("rangepartitioning") == 1


def test_deal_journey_counts_its_events_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse is only decided while the query runs
    try:
        plan = _plan(Q.deal_journey(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One scan counts the events per client and day, for both uses; the other one reads the touches.
    assert sum("ga4_events.parquet" in line for line in plan.splitlines()) == 2
