"""Customers: contacts that share a web client id or an email, directly or through others.

Contacts and the values they share form a graph whose connected components are the persons.
It is contracted step by step: every contact hands its neighbours to the smallest of them,
until each component is a star around its smallest contact. The number of steps grows with
the logarithm of the longest chain. The smallest neighbour is a grouped minimum joined back
on the contact, so an id that a third of all contacts share is combined before the shuffle
and split after it, and never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.sequencing import attach_group_totals
from touchcredit.sources.storage import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest`` (the smallest node of its component) for every linked node but the smallest itself.

    ``links`` has the columns a and b, both bigint, in any direction and with repeats. Each
    step is written to the checkpoint folder: a lost executor costs one step.
    """
    smallest = F.min("b").alias("m")
    stars = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every larger neighbour is handed to the smallest neighbour (or to the node itself) ...
        larger = (attach_group_totals(both, ["a"], [smallest]).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        # ... and then every smaller one, so that chains get shorter from both ends.
        smaller = attach_group_totals(larger, ["a"], [smallest])
        stars = cut_lineage(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                            .unionAll(smaller.select("a", F.col("m").alias("b"))).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("smallest"))


def contact_links(contacts: DataFrame) -> DataFrame:
    """Each contact (a) with the smallest contact (b) that holds the same client id or the same email.

    Client ids are compared exactly, emails without surrounding spaces and case. Blank values link nothing.
    """
    values = [F.struct(F.lit("client").alias("kind"), F.col("ga_user_id").alias("value")),
              F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value"))]
    held = (contacts.where(F.col("contact_id").isNotNull())
            .select("contact_id", F.explode(F.array(*values)).alias("held"))
            .where(F.trim("held.value") != "").distinct())
    return attach_group_totals(held, ["held"], [F.min("contact_id").alias("m")]).select(
        F.col("contact_id").alias("a"), F.col("m").alias("b"))


def resolve_identities(contacts: DataFrame) -> DataFrame:
    """contact_id, person_id (the person's smallest contact) and contacts (how many it has), once per contact."""
    groups = connected_groups(contact_links(contacts))
    everyone = contacts.where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
    persons = everyone.join(groups, F.col("contact_id") == F.col("node"), "left").select(
        "contact_id", F.coalesce("smallest", "contact_id").alias("person_id"))
    return attach_group_totals(persons, ["person_id"], [F.count(F.lit(1)).alias("contacts")])


def acquisition_cohorts(persons: DataFrame, won: DataFrame, touches: DataFrame) -> DataFrame:
    """Revenue of customers over the months after their first purchase, by the paid source that first reached them.

    ``persons`` comes from :func:`resolve_identities`, ``won`` holds won deals with their
    contact, and ``touches`` the contacts' paid touches. A customer without a touch up to the
    day of the first purchase has the source 'none'.
    """
    person_of = persons.select(F.struct("contact_id").alias("__contact"), "person_id")
    with_person = lambda rows: rows.join(person_of, F.struct(rows["contact_id"]) == F.col("__contact")).drop("__contact")
    bought = with_person(won.where(F.col("deal_closed_timestamp").isNotNull() & F.col("contact_id").isNotNull())
                         .dropDuplicates(["deal_id"])).select(
        "person_id", "deal_id", "revenue_amount", F.to_date("deal_closed_timestamp").alias("day"))
    first = bought.groupBy("person_id").agg(F.min("day").alias("first_day"))
    # One row per person, day and source; the earliest touch of each day is enough to find the earliest of all.
    daily = with_person(touches).groupBy("person_id", "event_date").agg(
        F.min(F.struct("event_timestamp", "event_id", "traffic_source_source")).alias("touch"))
    source = (first.join(daily, "person_id").where(F.col("event_date") <= F.col("first_day"))
              .groupBy("person_id").agg(F.min("touch")["traffic_source_source"].alias("source")))
    customers = first.join(source, "person_id", "left").select(
        "person_id", F.coalesce("source", F.lit("none")).alias("acquisition_source"), F.trunc("first_day", "month").alias("cohort_month"))
    cohort = ["acquisition_source", "cohort_month"]
    month = lambda c: F.year(c) * 12 + F.month(c)
    by_month = (bought.join(customers, "person_id")
                .withColumn("month_number", (month("day") - month("cohort_month")).cast("int"))
                .groupBy(*cohort, "month_number")
                .agg(F.count_distinct("person_id").alias("buyers"), F.count(F.lit(1)).alias("deals"),
                     F.sum("revenue_amount").cast("decimal(28,2)").alias("revenue")))
    sizes = customers.groupBy(*cohort).agg(F.count(F.lit(1)).alias("cohort_size"))
    # Few rows are left here: one per source, month and month number.
    to_date = F.sum("revenue").over(Window.partitionBy(*cohort).orderBy("month_number"))
    return by_month.join(sizes, cohort).select(
        *cohort, "month_number", "buyers", "deals", "revenue", "cohort_size",
        (to_date.cast("double") / F.col("cohort_size")).alias("value_to_date"))
