"""Choose documents by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ids that are sent to every task (8 bytes each); a longer list is joined by shuffling the documents.
BROADCAST_IDS = 1_000_000


def with_ids(documents: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The documents whose id is in ``ids`` (one column of that name), with their columns.

    Ids are far smaller than texts, so a list of checked size is broadcast and the texts stay in place.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return documents.join(F.broadcast(ids) if few else ids, column, "left_semi").select(*documents.columns)
