"""Builds and refreshes of the stored tables.

All jobs over one input location share one set of stored tables (see
``touchcredit.sources.versions``) in the session's ``spark.checkpoint.dir``: staged events,
contacts and deals, which later batches are merged into by key, and both ad tables, which
every run replaces. Each job merges the sources that are not merged yet and then reads the
tables as the run it stands for left them. Jobs can therefore be repeated, or restarted
after a stop at any point, in any order, and results read before stay readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.expressions import is_won
from touchcredit.operators import staging
from touchcredit.operators.quality import ColumnCheck, quality_report
from touchcredit.operators.starter import filter_by_id, literal_rows
from touchcredit.options import DEFAULT_OPTIONS, AttributionOptions
from touchcredit.plans.chain import AttributionChain, StagedTables
from touchcredit.sources.reader import read_source, source_identity
from touchcredit.sources.schemas import ENTITY_KEYS
from touchcredit.sources.storage import publish_view, workspace
from touchcredit.sources.versions import StoredTable, Version

AD_TABLES = ("google_ads", "linkedin_ads")

STAGERS = {
    "ga4_events": staging.stage_events,
    "hubspot_contacts": staging.stage_contacts,
    "hubspot_deals": staging.stage_deals,
}

#: What precedes and follows a table's name in the sources of run 0, 1 and 2.
RUNS = (("", ""), ("", "_increment"), ("next_", "_increment"))


def stored_table(spark: SparkSession, location: str, table: str) -> StoredTable:
    """The stored staged table that all jobs over ``location`` share."""
    return StoredTable(spark, f"{workspace(spark, 'tables', location)}/{table}", ENTITY_KEYS.get(table))


def merge_source(spark: SparkSession, location: str, table: str, source: str | None = None) -> Version:
    """Merge a source into the stored table, the table's own one by default; one merged before changes nothing."""
    source = source or table
    rows = STAGERS[table](read_source(spark, source, location))
    return stored_table(spark, location, table).merge(rows, source_identity(spark, source, location), source)


def replace_ads(spark: SparkSession, location: str, table: str) -> Version:
    """Store an ad platform's spend report as it is now."""
    rows = staging.stage_ads(read_source(spark, table, location))
    return stored_table(spark, location, table).replace(rows, source_identity(spark, table, location))


@dataclass(frozen=True)
class StoredRun:
    """The five stored tables as one run left them."""

    spark: SparkSession
    location: str
    versions: dict[str, Version]

    def table(self, name: str) -> DataFrame:
        return stored_table(self.spark, self.location, name).read(self.versions[name])

    def staged(self, options: AttributionOptions = DEFAULT_OPTIONS) -> StagedTables:
        """The tables for the model chain; deals are flagged by the won stage of the options."""
        deals = self.table("hubspot_deals").withColumn("is_won_deal", is_won("deal_stage", options.won_stage))
        return StagedTables(events=self.table("ga4_events"), contacts=self.table("hubspot_contacts"), deals=deals,
                            google_ads=self.table("google_ads"), linkedin_ads=self.table("linkedin_ads"))


def run_until(spark: SparkSession, location: str, last: int, tables: tuple[str, ...] = (*STAGERS, *AD_TABLES)) -> list[StoredRun]:
    """The stored state after the first build (run 0) and after each refresh up to ``last``.

    Every run merges its batches into what the run before left. Runs done before are not
    repeated, so a stopped call goes on where it ended.
    """
    keyed_so_far: dict[str, Version] = {}
    runs = []
    for before, after in RUNS[:last + 1]:
        keyed = {t: merge_source(spark, location, t, f"{before}{t}{after}") for t in tables if t in STAGERS}
        keyed_so_far = {**keyed_so_far, **keyed}
        ads = {t: replace_ads(spark, location, t) for t in tables if t in AD_TABLES}
        runs.append(StoredRun(spark, location, {**keyed_so_far, **ads}))
    return runs


def publish_models(chain: AttributionChain) -> None:
    """Expose the staged tables and every intermediate model by name."""
    publish_view(chain.staged.events, "stage_events")
    publish_view(chain.staged.contacts, "stage_contacts")
    publish_view(chain.staged.deals, "stage_deals")
    publish_view(chain.staged.google_ads, "stage_google_ads")
    publish_view(chain.staged.linkedin_ads, "stage_linkedin_ads")
    for name, df in chain.models().items():
        publish_view(df, name)


def build_models(spark: SparkSession, location: str, options: AttributionOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Store the five raw sources as staged tables, publish the models over them by name, return the campaign KPIs."""
    chain = AttributionChain(run_until(spark, location, 0)[0].staged(options), options)
    publish_models(chain)
    return chain.campaign_kpis


def incremental_refresh(spark: SparkSession, location: str,
                        options: AttributionOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Merge the three incoming batches into the stored tables; returns KPIs over the merged tables."""
    return AttributionChain(run_until(spark, location, 1)[1].staged(options), options).campaign_kpis


def successive_refreshes(spark: SparkSession, location: str,
                         options: AttributionOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Build, then merge two sets of batches in turn; campaign KPIs after every run, with its number."""
    kpis = None
    for number, run in enumerate(run_until(spark, location, 2)):
        rows = AttributionChain(run.staged(options), options).campaign_kpis
        rows = rows.select(F.lit(number).alias("run"), *rows.columns)
        kpis = rows if kpis is None else kpis.unionByName(rows)
    return kpis


def staged_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Merge the table's raw source, unless that is done, and return all that is stored, later batches included."""
    merge_source(spark, location, table)
    return stored_table(spark, location, table).read()


def stage_events(spark: SparkSession, location: str) -> DataFrame:
    """Stored web events: raw columns, no cleaning or deduplication, and whatever batches were merged since."""
    return staged_table(spark, location, "ga4_events")


def stage_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Stored CRM contacts with the creation timestamp renamed, and whatever batches were merged since."""
    return staged_table(spark, location, "hubspot_contacts")


def stage_deals(spark: SparkSession, location: str) -> DataFrame:
    """Stored CRM deals with close time and amount renamed and the won flag, and whatever batches were merged since."""
    return staged_table(spark, location, "hubspot_deals")


def stage_google_ads(spark: SparkSession, location: str) -> DataFrame:
    """Stored Google campaign spend with cost per click and a USD tag."""
    return stored_table(spark, location, "google_ads").read(replace_ads(spark, location, "google_ads"))


def stage_linkedin_ads(spark: SparkSession, location: str) -> DataFrame:
    """Stored LinkedIn campaign spend with cost per click and a USD tag."""
    return stored_table(spark, location, "linkedin_ads").read(replace_ads(spark, location, "linkedin_ads"))


def upsert_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Merge one table's incoming batch into what is stored; returns the table as that merge left it."""
    return run_until(spark, location, 1, (table,))[1].table(table)


def upsert_events(spark: SparkSession, location: str) -> DataFrame:
    """Staged events after merging the incoming event batch by event_id."""
    return upsert_table(spark, location, "ga4_events")


def upsert_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Staged contacts after merging the incoming contact batch by contact_id."""
    return upsert_table(spark, location, "hubspot_contacts")


def upsert_deals(spark: SparkSession, location: str) -> DataFrame:
    """Staged deals after merging the incoming deal batch by deal_id."""
    return upsert_table(spark, location, "hubspot_deals")


# The declared column checks: table, column, check.
EVENT_CHECKS = (
    ColumnCheck("stage_events", "event_id", "not_null"),
    ColumnCheck("stage_events", "event_id", "unique"),
    ColumnCheck("stage_events", "user_id", "not_null"),
)
CONTACT_CHECKS = (
    ColumnCheck("stage_contacts", "contact_id", "not_null"),
    ColumnCheck("stage_contacts", "contact_id", "unique"),
    ColumnCheck("stage_contacts", "email", "not_null"),
    ColumnCheck("stage_contacts", "ga_user_id", "not_null"),
)
DEAL_CHECKS = (
    ColumnCheck("stage_deals", "deal_id", "not_null"),
    ColumnCheck("stage_deals", "deal_id", "unique"),
)
STARTER_CHECKS = (
    ColumnCheck("literal_rows", "id", "unique"),
    ColumnCheck("literal_rows", "id", "not_null"),
    ColumnCheck("filter_by_id", "id", "unique"),
    ColumnCheck("filter_by_id", "id", "not_null"),
)

DECLARED_CHECKS = (*EVENT_CHECKS, *CONTACT_CHECKS, *STARTER_CHECKS)


def run_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """The declared checks over the tables as the first build stored them and the starter models, one row each."""
    build = run_until(spark, location, 0, ("ga4_events", "hubspot_contacts"))[0]
    starter = literal_rows(spark)
    tables = {
        "stage_events": build.table("ga4_events"),
        "stage_contacts": build.table("hubspot_contacts"),
        "literal_rows": starter,
        "filter_by_id": filter_by_id(starter, 1),
    }
    return quality_report(tables, DECLARED_CHECKS)


def refreshed_table_checks(spark: SparkSession, location: str) -> DataFrame:
    """The declared key and NULL checks on what the build and each refresh stored, with the number of rows."""
    report = None
    for number, run in enumerate(run_until(spark, location, 2, tuple(STAGERS))):
        tables = {"stage_events": run.table("ga4_events"), "stage_contacts": run.table("hubspot_contacts"),
                  "stage_deals": run.table("hubspot_deals")}
        sizes = None
        for name, rows in tables.items():
            size = rows.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
            sizes = size if sizes is None else sizes.unionByName(size)
        checked = (quality_report(tables, (*EVENT_CHECKS, *CONTACT_CHECKS, *DEAL_CHECKS))
                   .join(F.broadcast(sizes), "table_name")
                   .select(F.lit(number).alias("run"), "table_name", "column_name", "check_name", "table_rows", "failures", "passed"))
        report = checked if report is None else report.unionByName(checked)
    return report
