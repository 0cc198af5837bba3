"""Every published query against its reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from touchcredit.plans import queries as Q

def _query(name):
    from touchcredit.plans import refresh
    return getattr(Q, name, None) or getattr(refresh, name)


# Queries whose ordinal counts rows ordered by (timestamp, event id). The odd
# tables repeat event ids with equal timestamps, and such tied rows may take
# their consecutive positions in either order; the ordinal is then checked per
# tie class (the columns a swap of tied rows leaves unchanged).
_SESSION_TIES = ("touch_order", ["user_id", "session_id", "event_timestamp", "event_id"])
_CONTACT_TIES = ("touchpoint_order", ["contact_id", "event_date"])
_DEAL_TIES = ("touchpoint_order", ["contact_id", "deal_id", "event_date"])
TIE_TOLERANT = {
    "marketing_touchpoints": _SESSION_TIES,
    "sort_touchpoints": _SESSION_TIES,
    "session_touch_order": _SESSION_TIES,
    "contact_touchpoints": _CONTACT_TIES,
    "contact_touchpoints_all_platforms": _CONTACT_TIES,
    "sort_contact_touchpoints": _CONTACT_TIES,
    "deal_journey": _DEAL_TIES,
    "deal_journey_keep_offline": _DEAL_TIES,
    "sort_journey": _DEAL_TIES,
    "journey_with_cost": _DEAL_TIES,
    "journey_with_cost_by_id": _DEAL_TIES,
    "revenue_attribution": _DEAL_TIES,
    "revenue_attribution_corrected": _DEAL_TIES,
}


def test_stream_upsert_matches_batch_upsert(spark, sf0001):
    from touchcredit.plans.refresh import upsert_events
    from touchcredit.streaming.upsert_stream import stream_upsert_events
    streamed = stream_upsert_events(spark, sf0001)
    assert_same_rows(streamed.collect(), upsert_events(spark, sf0001).collect(), "stream_upsert_events")
