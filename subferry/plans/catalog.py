"""Insert-only loads for the servers, plans and groupings of the normalised model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import price_cents, speed_unit, speed_value
from subferry.operators.loads import first_row_per_new_key, get_max_id, rows_to_insert
from subferry.operators.numbering import assign_ids
from subferry.operators.rejects import accepted_rows, violates_any_rule
from subferry.plans.screening import plan_rules, quarantined_plans
from subferry.plans.summary import Load
from subferry.sources.inputs import LEGACY_GROUP, LEGACY_PLAN, LEGACY_SERVER
from subferry.sources.outputs import GROUPING, PLAN, PLAN_KEY, PLAN_REJECTS, SERVER
from subferry.sources.tables import read_table
from subferry.sources.target import Draft, Release, Target


def inserted_by(release: Release) -> Column:
    """Return a predicate that matches plans or subscriptions inserted by the given release."""
    return F.col("release").eqNullSafe(release.number)


def flag_inserted(df: DataFrame, release: Release) -> DataFrame:
    """Replace the lineage columns of stored plans or subscriptions with an ``inserted`` flag."""
    return df.withColumn("inserted", inserted_by(release)).drop("source_ord", "release")


def parse_plans(plans: DataFrame) -> DataFrame:
    """Parse legacy plan speeds into value and unit, and prices into cents. Rate limits remain strings."""
    speed = F.col("speed")
    return plans.withColumns(
        {
            "speed": speed_value(speed),
            "unit": speed_unit(speed),
            "price": price_cents(F.col("price")),
        }
    )


def build_server_load(servers: DataFrame, existing: DataFrame) -> Load:
    """Build a load that inserts the first row per new location and every row with a null location."""
    batch = servers.withColumnRenamed("address", "host")
    inserts = rows_to_insert(batch, existing, ["location"]).withColumnRenamed(
        "ord", "source_ord"
    )
    return Load(
        SERVER, servers, existing, inserts.withColumn("name", F.col("location"))
    )


def build_grouping_load(groups: DataFrame, existing: DataFrame) -> Load:
    """Build a load that inserts the first row per new name and every row with a null name."""
    inserts = rows_to_insert(
        groups.select("ord", "name"), existing, ["name"]
    ).withColumnRenamed("ord", "source_ord")
    return Load(GROUPING, groups, existing, inserts)


def build_plan_load(plans: DataFrame, existing: DataFrame) -> Load:
    """Build a load that inserts the first valid row per new (name, speed, unit) key.

    Ids are assigned to all valid rows, starting after the maximum existing id, so skipped rows leave gaps.
    """
    plans_with_ids = assign_ids(
        parse_plans(accepted_rows(plans, plan_rules())), after=get_max_id(existing)
    )
    new_plans = first_row_per_new_key(
        plans_with_ids, existing, PLAN_KEY
    ).withColumnRenamed("ord", "source_ord")
    inserts = new_plans.withColumn("description", F.concat_ws(" ", *PLAN_KEY))
    return Load(
        PLAN, plans, existing, inserts, rejected=violates_any_rule(plan_rules())
    )


def add_servers(draft: Draft, servers: DataFrame) -> Load:
    """Append new servers to a draft."""
    load = build_server_load(servers, draft.read(SERVER))
    draft.append(SERVER, load.changes)
    return load


def add_groupings(draft: Draft, groups: DataFrame) -> Load:
    """Append new groupings to a draft."""
    load = build_grouping_load(groups, draft.read(GROUPING))
    draft.append(GROUPING, load.changes)
    return load


def add_plans(draft: Draft, plans: DataFrame) -> Load:
    """Append new plans to a draft and overwrite its quarantine table with the rejected rows."""
    draft.replace(PLAN_REJECTS, quarantined_plans(plans, plan_rules()))
    load = build_plan_load(plans, draft.read(PLAN))
    draft.append(PLAN, load.changes.withColumn("release", F.lit(draft.number)))
    return load


def import_servers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert servers with a new location (by exact match) and return all servers, excluding passwords.

    Null locations never match, so those rows are inserted again on every run.
    """
    with Target(spark, target, source).publishing() as draft:
        add_servers(draft, read_table(spark, source, LEGACY_SERVER))
    return draft.read(SERVER).drop("password")


def import_groupings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert one grouping per new name and return all groupings.

    Null names never match, so those rows are inserted again on every run.
    """
    with Target(spark, target, source).publishing() as draft:
        add_groupings(draft, read_table(spark, source, LEGACY_GROUP))
    return draft.read(GROUPING).select("source_ord", "name")


def import_plans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert plans with a new (name, speed, unit) key and return all plans with an ``inserted`` flag."""
    with Target(spark, target, source).publishing() as draft:
        add_plans(draft, read_table(spark, source, LEGACY_PLAN))
    return flag_inserted(draft.read(PLAN), draft)
