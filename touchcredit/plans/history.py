"""What changed from run to run of the stored tables: versions of deals, and revenue that refreshes restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.expressions import exact_sum_as_double
from touchcredit.operators.staging import STAGED_DEAL_COLUMNS
from touchcredit.options import CORRECTED_OPTIONS, AttributionOptions
from touchcredit.plans.chain import AttributionChain
from touchcredit.plans.refresh import run_until, stored_table
from touchcredit.sources.storage import cut_lineage

HISTORY_COLUMNS = ("deal_id", "first_run", "last_run", *STAGED_DEAL_COLUMNS[1:])

#: Smallest change of a sum that counts as a restatement.
LEAST_CHANGE = 0.005


def extend_history(history: DataFrame | None, deals: DataFrame, run: int) -> DataFrame:
    """The history after one more run: spans of runs that left a deal with the same contents.

    A deal whose contents changed closes its open span with the run before and opens one.
    """
    row = F.struct(*STAGED_DEAL_COLUMNS)
    now = deals.where(F.col("deal_id").isNotNull()).groupBy("deal_id").agg(F.max(row).alias("now"))
    span = lambda first, last, contents: F.struct(first.alias("first_run"), last.cast("int").alias("last_run"), contents.alias("row"))
    opened = span(F.lit(run), F.lit(None), F.col("now"))
    if history is None:
        spans = now.select(opened.alias("span"))
    else:
        closed = history.where(F.col("last_run").isNotNull()).select(span(F.col("first_run"), F.col("last_run"), row).alias("span"))
        standing = history.where(F.col("last_run").isNull()).select(F.col("deal_id"), "first_run", row.alias("then"))
        both = standing.join(now, "deal_id", "full")
        kept = span(F.col("first_run"), F.lit(None), F.col("then"))
        ended = span(F.col("first_run"), F.lit(run - 1), F.col("then"))
        after = (F.when(F.col("then").isNull(), F.array(opened))
                 .when(F.col("now").isNull() | F.col("then").eqNullSafe(F.col("now")), F.array(kept))
                 .otherwise(F.array(ended, opened)))
        spans = closed.unionAll(both.select(F.explode(after).alias("span")))
    return spans.select("span.row.deal_id", "span.first_run", "span.last_run", *[f"span.row.{c}" for c in STAGED_DEAL_COLUMNS[1:]])


def deal_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each deal over the first load and two batches; each run extends the stored history."""
    table = stored_table(spark, location, "deal_history")
    history = None
    for number, run in enumerate(run_until(spark, location, 2, ("hubspot_deals",))):
        source = f"after {run.versions['hubspot_deals'].source}"
        done = next((v for v in table.versions() if v.source == source), None)
        done = done or table.replace(extend_history(history, run.table("hubspot_deals"), number), source)
        history = table.read(done)
    return history.select(*HISTORY_COLUMNS)


def attributed_sums(chain: AttributionChain) -> DataFrame:
    """Attributed revenue per deal and campaign, NULL standing for no campaign, with the deal's own revenue."""
    return chain.revenue_attribution.groupBy("deal_id", "ad_platform", "campaign_id").agg(
        exact_sum_as_double("revenue_attributed").alias("revenue"), F.max("revenue_amount").alias("amount"))


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sums of :func:`attributed_sums` that differ between two runs, with the reason, which is the deal's."""
    key = ("deal_id", "ad_platform", "campaign_id")
    none = F.lit(None)
    stacked = (before.select(*key, F.col("revenue").alias("b"), none.cast("double").alias("a"), F.col("amount").alias("amount_b"),
                             none.cast("decimal(18,2)").alias("amount_a"))
               .unionByName(after.select(*key, none.cast("double").alias("b"), F.col("revenue").alias("a"),
                                         none.cast("decimal(18,2)").alias("amount_b"), F.col("amount").alias("amount_a"))))
    sums = stacked.groupBy(*key).agg(*[F.max(c).alias(c) for c in ("b", "a", "amount_b", "amount_a")])
    # A deal has one row per campaign here, however many touches it had.
    deals = stacked.groupBy("deal_id").agg(
        F.count("b").alias("had"), F.count("a").alias("has"), F.max("amount_b").alias("was"), F.max("amount_a").alias("is"))
    reason = (F.when(F.col("had") == 0, "new_deal").when(F.col("has") == 0, "dropped_deal")
              .when(~F.col("was").eqNullSafe(F.col("is")), "amount").otherwise("touches"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return (sums.where(F.abs(zero("a") - zero("b")) > LEAST_CHANGE)
            .join(deals.select("deal_id", reason.alias("reason")), "deal_id")
            .select(*key, zero("b").alias("revenue_before"), zero("a").alias("revenue_after"), "reason"))


def restated_revenue(spark: SparkSession, location: str, options: AttributionOptions = CORRECTED_OPTIONS) -> DataFrame:
    """Attributed revenue that each refresh changed against the run before, per deal and campaign."""
    sums = [cut_lineage(attributed_sums(AttributionChain(run.staged(options), options))) for run in run_until(spark, location, 2)]
    found = None
    for number in (1, 2):
        changed = restatements(sums[number - 1], sums[number])
        changed = changed.select(F.lit(number).alias("run"), *changed.columns)
        found = changed if found is None else found.unionByName(changed)
    return found
