"""Customer, path and return reports against reference SQL and on small rows made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.conftest import assert_same_rows, duck_for
from touchcredit.operators.identity import resolve_identities
from touchcredit.operators.paths import attribution_model_comparison, conversion_paths
from touchcredit.operators.returns import latest_rates
from touchcredit.plans import history, queries, refresh
from touchcredit.plans import report_sql as sql

CASES = {
    "conversion_paths": sql.CONVERSION_PATHS_SQL,
    "attribution_model_comparison": sql.ATTRIBUTION_MODEL_COMPARISON_SQL,
    "won_revenue_coverage": sql.WON_REVENUE_COVERAGE_SQL,
    "monthly_campaign_returns": sql.MONTHLY_CAMPAIGN_RETURNS_SQL,
    "resolve_identities": sql.RESOLVE_IDENTITIES_SQL,
    "clean_events": sql.CLEAN_EVENTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, request, folder, name):
    location = request.getfixturevalue(folder)
    actual = getattr(queries, name)(spark, location)
    result = duck_for(location).execute(CASES[name])
    assert actual.columns == [d[0] for d in result.description]
    money = {i for i, t in enumerate(actual.dtypes) if t[1] == "double"}
    # Sums of shares are compared to the cent, moved off the halves: the two engines add them up in different order.
    tidy = lambda rows: [tuple(round(float(v) + 0.00123, 2) if i in money and v is not None else v for i, v in enumerate(r)) for r in rows]
    assert_same_rows(tidy(actual.collect()), tidy(result.fetchall()), name)


def test_a_chain_of_contacts_is_one_person_however_long(spark):
    schema = "contact_id long, ga_user_id string, email string"
    chain = [(1000 - i, f"c{i // 2}", f" E{(i + 1) // 2}@x.test ".upper() if i % 2 else f"e{(i + 1) // 2}@x.test") for i in range(200)]
    alone = [(5000, None, None), (5001, "", "  "), (5002, "", "  "), (5003, "c0 ", None), (5003, "c0 ", None)]
    kiosk = [(10_000 + i, "kiosk", f"k{i}@x.test") for i in range(300)]
    found = {r.contact_id: (r.person_id, r.contacts) for r in resolve_identities(spark.createDataFrame(chain + alone + kiosk, schema)).collect()}
    assert {found[c] for c, *_ in chain} == {(801, 200)}
    assert {found[c] for c, *_ in kiosk} == {(10_000, 300)}
    assert [found[c] for c in (5000, 5001, 5002, 5003)] == [(5000, 1), (5001, 1), (5002, 1), (5003, 1)]
    assert resolve_identities(spark.createDataFrame([], schema)).count() == 0


def _journey(spark, touches):
    """touches: deal, day of March, time, event, source, campaign; every deal closes on the 15th for 100 times its id."""
    rows = [(d, date(2025, 3, 15), Decimal(100 * d), day and date(2025, 3, day), t, e, s, "cpc", c) for d, day, t, e, s, c in touches]
    return spark.createDataFrame(rows, "deal_id long, deal_closed date, revenue_amount decimal(18,2), event_date date, event_timestamp long, "
                                       "event_id long, traffic_source_source string, traffic_source_medium string, touch_campaign_id long")


def test_paths_write_repeated_channels_once_across_days(spark):
    found = conversion_paths(_journey(spark, [
        (1, 1, 10, 1, "a", 7), (1, 1, 10, 1, "a", 7), (1, 1, 11, 2, "b", 7), (1, 3, 30, 3, "b", 7), (1, 3, 31, 4, "a", 7), (1, 9, 90, 5, "a", 8),
        (2, 5, 50, 9, "a", 7), (2, 5, 50, 8, "b", 7), (2, 6, 60, 6, "a", 7), (3, None, None, None, "offline", None)])).collect()
    assert {tuple(r) for r in found} == {("a / cpc > b / cpc > a / cpc", 1, Decimal(100), 14.0), ("b / cpc > a / cpc", 1, Decimal(200), 10.0)}


def test_every_model_adds_up_to_the_same_revenue(spark):
    found = {(r.traffic_source_source, r.campaign_id): r for r in attribution_model_comparison(_journey(spark, [
        (1, 1, 10, 1, "a", 7), (1, 1, 10, 2, "b", None), (1, 8, 80, 3, "a", 7), (1, 15, 99, 4, "a", 8), (2, 15, 5, 5, "a", 8)])).collect()}
    one, tied, last = found["a", 7], found["b", None], found["a", 8]
    assert (one.first_touch, tied.first_touch, last.first_touch) == (50, 50, 200)
    assert (one.last_touch, tied.last_touch, last.last_touch) == (0, 0, 300)
    assert (one.linear, tied.linear, last.linear) == (50, 25, 225)
    assert (one.time_decay, tied.time_decay, last.time_decay) == pytest.approx((37.5, 12.5, 250), abs=1e-6)
    assert (one.deals, last.deals) == (1, 2)


def test_the_latest_usable_rate_counts(spark):
    day = lambda n: date(2025, 3, n)
    rates = spark.createDataFrame([(day(3), Decimal("1.1"), None), (day(5), None, Decimal("1.3")), (day(7), Decimal("1.2"), Decimal("1.4"))],
                                  "date date, usd_per_eur decimal(18,6), usd_per_gbp decimal(18,6)")
    asked = spark.createDataFrame([(c, day(n)) for c in ("EUR", "GBP", "CHF") for n in (2, 3, 6, 7, 30)] + [("EUR", None), (None, day(7))],
                                  "currency string, day date")
    found = {(r.currency, r.day.day): float(r.rate) for r in latest_rates(asked, rates).collect()}
    assert found == {("EUR", 3): 1.1, ("EUR", 6): 1.1, ("EUR", 7): 1.2, ("EUR", 30): 1.2, ("GBP", 6): 1.3, ("GBP", 7): 1.4, ("GBP", 30): 1.4}


def test_cohorts_add_up_to_all_purchases(spark, sf001):
    rows = queries.acquisition_cohorts(spark, sf001).collect()
    won = queries.won_deals(spark, sf001).where("deal_closed_timestamp is not null").join(
        queries.resolve_identities(spark, sf001), "contact_id").select("deal_id", "person_id").distinct()
    assert sum(r.deals for r in rows) == won.count()
    assert sum(r.cohort_size for r in rows if r.month_number == 0) == won.select("person_id").distinct().count()
    assert all(r.buyers == r.cohort_size for r in rows if r.month_number == 0)
    assert len({(r.acquisition_source, r.cohort_month, r.month_number) for r in rows}) == len(rows)


def test_history_and_restatements_follow_the_stored_runs(spark, sf0001, own_folder):
    location = own_folder(sf0001)
    versions = history.deal_history(spark, location).collect()
    runs = refresh.run_until(spark, location, 2)
    for number, run in enumerate(runs):
        standing = {r.deal_id: r.deal_stage for r in versions if r.first_run <= number and (r.last_run is None or r.last_run >= number)}
        assert standing == {r.deal_id: r.deal_stage for r in run.table("hubspot_deals").collect()}
    assert history.deal_history(spark, location).count() == len(versions) > len(standing)
    restated = history.restated_revenue(spark, location).collect()
    change = {}
    for r in restated:
        change[r.run, r.deal_id, r.reason] = change.get((r.run, r.deal_id, r.reason), 0) + r.revenue_after - r.revenue_before
    assert restated and all(abs(v) < 0.02 for (_, _, reason), v in change.items() if reason == "touches")
    assert {r.reason for r in restated} <= {"new_deal", "dropped_deal", "amount", "touches"}
