"""Removal effects against a brute-force walk over journeys that the test makes up."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from touchcredit.operators.removal import markov_attribution
from touchcredit.plans import queries

TOUCH = ("contact_id string, event_date date, event_timestamp long, event_id string, traffic_source_source string, "
         "touch_campaign_id long")
DAY = 86_400_000


def _chance(journeys, removed=None):
    """Probability of winning, by repeated steps; every step into ``removed`` is lost."""
    leaving = {}
    for channels, won in journeys:
        path = ["start", *channels, "won" if won else "lost"]
        for a, b in zip(path[:-1], path[1:], strict=True):
            leaving.setdefault(a, Counter())["lost" if b == removed else b] += 1
    chance = dict.fromkeys(leaving, 0.0) | {"won": 1.0, "lost": 0.0}
    for _ in range(2000):
        chance |= {a: sum(n * chance[b] for b, n in to.items()) / sum(to.values()) for a, to in leaving.items()}
    return chance["start"]


def test_effects_equal_a_brute_force_walk(spark):
    a, b, c, d = ("google", 1), ("google", None), ("facebook", 2), ("linkedin", 3)
    # Contact, deal (None: no deal reached), revenue, channels; touches lie on two to a day.
    made = [("x", "d1", 100.0, [a, b, a]), ("x", None, None, [c, c, b]), ("y", "d2", 50.0, [c]), ("z", None, None, [a, d]), ("w", "d3", 30.0, [b, c, a, a])]
    touches, journey, at = [], [], 0
    for contact, deal, revenue, channels in made:
        for channel in channels:
            at += 1
            row = (contact, date.fromordinal(date(1970, 1, 1).toordinal() + at // 2), at * DAY // 2, f"e{at}", *channel)
            touches += [row, row]
            if deal:
                journey.append((*row, deal, revenue))
    journey.append((None, None, None, None, "offline", None, "d4", 999.0))
    reached = spark.createDataFrame(journey, f"{TOUCH}, deal_id string, revenue_amount double")
    found = {(r[0], r[1]): r for r in markov_attribution(spark.createDataFrame(touches, TOUCH), reached).collect()}
    journeys = [(channels, deal is not None) for _, deal, _, channels in made]
    effect = {ch: 1 - _chance(journeys, ch) / _chance(journeys) for ch in (a, b, c, d)}
    assert set(found) == set(effect)
    for channel, value in effect.items():
        assert found[channel].removal_effect == pytest.approx(value, abs=1e-9)
        assert found[channel].revenue == pytest.approx(180 * value / sum(effect.values()))
        assert found[channel].deals == sum(channel in channels for _, deal, _, channels in made if deal)
    nothing_won = markov_attribution(spark.createDataFrame(touches, TOUCH), reached.limit(0)).collect()
    assert len(nothing_won) == 4 and all(r.deals == 0 and r.removal_effect is None and r.revenue is None for r in nothing_won)
    assert markov_attribution(spark.createDataFrame([], TOUCH), reached.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_credited_revenue_adds_up(spark, request, folder):
    location = request.getfixturevalue(folder)
    credited = sum(r.revenue for r in queries.markov_attribution(spark, location).collect())
    compared = sum(r.linear for r in queries.attribution_model_comparison(spark, location).collect())
    assert credited == pytest.approx(compared)
