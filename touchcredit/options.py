"""Options of the attribution chain and the classification rules it applies."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Medium values that mark a touch's traffic type; first rule wins, else 'other'.
SOURCE_TYPE_RULES: dict[str, tuple[str, ...]] = {
    "paid": ("cpc", "paid_social"),
    "organic": ("organic", "referral", "email"),
}

# Event names that give a touch category; first rule wins, else 'other'.
TOUCH_CATEGORY_RULES: dict[str, tuple[str, ...]] = {
    "landing": ("session_start",),
    "conversion": ("form_submit", "generate_lead", "request_quote"),
    "purchase": ("purchase",),
    "engagement": ("page_view",),
}

# Traffic sources and mediums whose sessions count as paid touches.
DEFAULT_PAID_SOURCES: tuple[str, ...] = ("google", "facebook")
ALL_PLATFORM_PAID_SOURCES: tuple[str, ...] = ("google", "facebook", "linkedin")
DEFAULT_PAID_MEDIUMS: tuple[str, ...] = ("cpc", "paid_search", "paid_social")

WON_STAGE = "closed_won"
LOOKBACK_DAYS = 90

# Values written into the row a won deal gets when no touch falls in its window.
OFFLINE_SOURCE = "offline"
OFFLINE_MEDIUM = "direct"
OFFLINE_TOUCH_TYPE = "offline"
OFFLINE_CAMPAIGN = "offline"

# Ad platform tags, named after the spend report each campaign row comes from.
GOOGLE_ADS = "google_ads"
LINKEDIN_ADS = "linkedin_ads"

CAMPAIGN_MATCH_MODES = ("source_like", "campaign_id")
REVENUE_GRAINS = ("touch", "deal")


@dataclass(frozen=True)
class AttributionOptions:
    """How the chain attributes revenue.

    The defaults reproduce the original model chain:

    * ``keep_offline`` -- False drops won deals without a touch in their window
      before attribution; True keeps them as offline rows under the deal's contact.
    * ``paid_sources`` / ``paid_mediums`` -- exact values whose sessions are touches.
    * ``campaign_match`` -- ``'source_like'`` matches a campaign when its
      lower-cased name occurs in the lower-cased traffic source (``%`` and ``_``
      act as wildcards); ``'campaign_id'`` matches the event's campaign id.
    * ``revenue_grain`` -- ``'touch'`` counts a deal's value once per touch row in
      contact AOV and influenced revenue; ``'deal'`` counts it once per deal.
    """

    lookback_days: int = LOOKBACK_DAYS
    paid_sources: tuple[str, ...] = DEFAULT_PAID_SOURCES
    paid_mediums: tuple[str, ...] = DEFAULT_PAID_MEDIUMS
    campaign_match: str = "source_like"
    revenue_grain: str = "touch"
    keep_offline: bool = False
    won_stage: str = WON_STAGE

    def __post_init__(self) -> None:
        if self.campaign_match not in CAMPAIGN_MATCH_MODES:
            raise ValueError(f"campaign_match must be one of {CAMPAIGN_MATCH_MODES}")
        if self.revenue_grain not in REVENUE_GRAINS:
            raise ValueError(f"revenue_grain must be one of {REVENUE_GRAINS}")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")

    def with_changes(self, **changes) -> AttributionOptions:
        return replace(self, **changes)


DEFAULT_OPTIONS = AttributionOptions()

# All four corrections together: offline deals kept, both ad platforms' sources
# count as paid, campaigns matched by id, each deal counted once per group.
CORRECTED_OPTIONS = AttributionOptions(
    keep_offline=True,
    paid_sources=ALL_PLATFORM_PAID_SOURCES,
    campaign_match="campaign_id",
    revenue_grain="deal",
)
