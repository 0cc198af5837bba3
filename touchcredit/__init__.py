"""Multi-touch marketing attribution on Spark DataFrames.

Stages web events, CRM contacts, deals and ad spend; links touches to
contacts; assigns touches to won deals inside non-overlapping lookback
windows; splits each deal's revenue equally across its touches; and reports
return on ad spend, cost per acquisition and order value per campaign.
"""

from touchcredit.options import CORRECTED_OPTIONS, DEFAULT_OPTIONS, AttributionOptions
from touchcredit.plans.chain import AttributionChain, RawSources, StagedTables

__all__ = ["AttributionChain", "AttributionOptions", "CORRECTED_OPTIONS", "DEFAULT_OPTIONS",
           "RawSources", "StagedTables"]
