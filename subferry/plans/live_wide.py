"""Run the wide migration directly against a live database, which holds the only state kept between runs."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subferry.operators.joins import lookup_join, build_skew_reference
from subferry.plans.go_live import publish_to_database
from subferry.plans.wide import add_wide_migration
from subferry.session import run_concurrently
from subferry.sources.database import Database
from subferry.sources.live import read_live, publish_snapshot
from subferry.sources.outputs import (
    WIDE_GROUPING,
    WIDE_PLAN,
    WIDE_SERVER,
    WIDE_SUBSCRIPTION,
)
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table
from subferry.sources.target import Target

# Table and column name overrides for a database that contains only the wide model.
WIDE_MODEL_NAMES = {
    "wide_plan": "plan",
    "wide_grouping": "grouping",
    "wide_server": "server",
    "wide_server.username": "user",
    "wide_subscription": "subscription",
}

# Columns to read back from each table, mapped to their aliases in the report.
_REPORT_COLUMNS = {
    WIDE_SUBSCRIPTION: {
        name: name
        for name in (
            "id",
            "name",
            "status_id",
            "reg_date",
            "cpnum_2",
            "plan_id",
            "server_id",
            "grouping_id",
        )
    },
    WIDE_PLAN: {"id": "plan_id", "name": "plan_name", "price": "plan_price"},
    WIDE_SERVER: {
        "id": "server_id",
        "location": "server_location",
        "host_addr": "host_addr",
    },
    WIDE_GROUPING: {"id": "grouping_id", "name": "grouping_name"},
}


def live_wide_subscriptions(spark: SparkSession, database: Database) -> DataFrame:
    """Return every wide subscription in the database joined to its plan, server and grouping.

    Dangling foreign keys produce nulls. ``list_rows`` is the total row count of the three lookup tables.
    """

    def read_with_count(table: Table) -> tuple[DataFrame, int]:
        df = read_live(spark, database, table, *_REPORT_COLUMNS[table]).toDF(
            *_REPORT_COLUMNS[table].values()
        )
        observation = Observation()
        return (
            materialize(df.observe(observation, F.count("*").alias("rows"))),
            observation.get["rows"],
        )

    (subscriptions, _), *lookups = run_concurrently(
        spark, *(partial(read_with_count, table) for table in _REPORT_COLUMNS)
    )
    row_counts = {lookup_df.columns[0]: row_count for lookup_df, row_count in lookups}
    skew_reference = build_skew_reference(subscriptions, row_counts)
    for lookup_df, _ in lookups:
        join_key = lookup_df.columns[0]
        subscriptions = lookup_join(
            subscriptions, lookup_df, [join_key], "id", like=skew_reference
        ).drop(join_key)
    return subscriptions.withColumn(
        "list_rows", F.lit(sum(row_counts.values())).cast("bigint")
    )


def migrate_wide_database(
    spark: SparkSession,
    source: str,
    database: Database,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Snapshot the wide model from the live database, run the wide migration on it and write the result back.

    Tables are resolved through the database's name mapping and used as is. Existing plans, groupings and servers are
    reused, so a rerun adds only unnamed rows. ``run_time`` (default: now) is the fallback for unparseable registration
    dates. Quarantine tables and the summary are written to ``target``. Returns the subscriptions from the database.
    """
    target_store = Target(spark, target, source)
    publish_snapshot(target_store, database, _REPORT_COLUMNS)
    with target_store.publishing() as draft:
        add_wide_migration(draft, source, run_time or datetime.now(UTC))
    publish_to_database(spark, target_store.folder, database)
    return live_wide_subscriptions(spark, database)
