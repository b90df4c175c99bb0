"""Referential integrity checks and business reports on the current state of the target system."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subferry.functions.dates import parse_date, utc_month
from subferry.operators.joins import lookup_join
from subferry.plans.lookups import CODE_LIST_OF_FIELD, CodeLists, with_plan
from subferry.sources.outputs import CODE, DETAIL, PLAN, SERVER, SUBSCRIPTION, USER
from subferry.sources.target import Release, Target

ACTIVE_STATUS = "Active"


def subscription_overview(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each subscription with its code names, plan, contact details and login; missing values are null."""
    release = Target(spark, target, source).latest()
    subscriptions = with_plan(release.read(SUBSCRIPTION), release.read(PLAN))
    enriched = CodeLists(release.read(CODE)).with_names(
        subscriptions, CODE_LIST_OF_FIELD
    )
    logins = release.read(USER).select(
        F.col("username").alias("id"), F.col("id").alias("user_id")
    )
    return (
        enriched.join(release.read(DETAIL), "id", "left")
        .join(logins, "id", "left")
        .select(
            *(
                "id",
                "name",
                "server_name",
                *CODE_LIST_OF_FIELD,
                "plan_name",
                "plan_price",
            ),
            *("email", "mobile", "address", "user_id"),
        )
    )


def _dangling_ids(release: Release) -> DataFrame:
    """Find dangling code and plan foreign keys in a single scan of the subscriptions."""
    rule_by_list = {name: f"{field}_id" for field, name in CODE_LIST_OF_FIELD.items()}
    codes = (
        release.read(CODE)
        .filter(F.col("list_name").isin(*rule_by_list))
        .replace(rule_by_list, subset="list_name")
    )
    valid_ids = codes.select("list_name", "id").union(
        release.read(PLAN).select(F.lit("plan_id"), "id")
    )
    foreign_keys = release.read(SUBSCRIPTION).unpivot(
        "id", [*rule_by_list.values(), "plan_id"], "rule", "bad_value"
    )
    dangling = lookup_join(
        foreign_keys,
        valid_ids.toDF("rule", "bad_value"),
        ["rule", "bad_value"],
        "id",
        "left_anti",
    )
    return dangling.select("rule", "id", F.col("bad_value").cast("string"))


def _unknown_servers(release: Release) -> DataFrame:
    locations = (
        release.read(SERVER).select(F.col("location").alias("server_name")).distinct()
    )
    unmatched = lookup_join(
        release.read(SUBSCRIPTION), locations, ["server_name"], "id", "left_anti"
    )
    return unmatched.select(F.lit("server_name"), "id", "server_name")


def _unpaired_details(release: Release) -> DataFrame:
    subscriptions = release.read(SUBSCRIPTION).select(
        "id", F.lit("no_detail").alias("if_lone_subscription")
    )
    details = release.read(DETAIL).select(
        "id", F.lit("no_subscription").alias("if_lone_detail")
    )
    rules = F.col("if_lone_subscription"), F.col("if_lone_detail")
    unmatched = subscriptions.join(details, "id", "full").filter(
        rules[0].isNull() | rules[1].isNull()
    )
    return unmatched.select(F.coalesce(*rules), "id", F.lit(None))


def target_integrity_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find referential integrity violations in the target system, one row per ``rule`` and offending id.

    ``rule`` names the subscription column whose ``bad_value`` is null or dangling (the default plan is not
    exempt), or is ``no_detail`` or ``no_subscription`` for a row with no match in the other table.
    """
    release = Target(spark, target, source).latest()
    return reduce(
        DataFrame.union,
        (
            check(release)
            for check in (_dangling_ids, _unknown_servers, _unpaired_details)
        ),
    )


def monthly_signups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count subscriptions by plan and registration month, with a running total per plan.

    The migration stores dates as raw strings. Unparseable dates are counted under a null month.
    """
    month = F.col("signup_month")
    signups = (
        Target(spark, target, source)
        .read(SUBSCRIPTION)
        .groupBy(
            "plan_id",
            utc_month(parse_date(F.col("registration_date"))).alias("signup_month"),
        )
        .agg(F.count("*").alias("signups"))
    )
    # Window partitions stay small: one row per calendar month, regardless of the plan's subscription count.
    cumulative_window = Window.partitionBy("plan_id").orderBy(month)
    return signups.withColumn(
        "running_signups",
        F.sum(F.when(month.isNotNull(), F.col("signups"))).over(cumulative_window),
    )


def top_plans_by_server(
    spark: SparkSession, source: str, target: str | None = None, places: int = 3
) -> DataFrame:
    """Return each server's top ``places`` plans by monthly revenue from active subscriptions.

    ``server_revenue_cents`` also includes plans ranked below the cutoff. Ties go to the lower plan id.
    """
    release = Target(spark, target, source).latest()
    priced_subscriptions = with_plan(
        release.read(SUBSCRIPTION), release.read(PLAN)
    ).filter(F.col("plan_price").isNotNull())
    active = (
        CodeLists(release.read(CODE))
        .with_names(priced_subscriptions, ["status"])
        .filter(F.col("status") == ACTIVE_STATUS)
    )
    plan_revenue = active.groupBy("server_name", "plan_id", "plan_name").agg(
        F.count("*").alias("subscriptions"), F.sum("plan_price").alias("revenue_cents")
    )
    # Window partitions stay small: one row per catalog plan, regardless of the server's subscription count.
    server_window = Window.partitionBy("server_name")
    ranked = plan_revenue.select(
        "server_name",
        F.row_number()
        .over(server_window.orderBy(F.desc("revenue_cents"), "plan_id"))
        .alias("place"),
        *("plan_id", "plan_name", "subscriptions", "revenue_cents"),
        F.sum("revenue_cents").over(server_window).alias("server_revenue_cents"),
    )
    return ranked.filter(F.col("place") <= places)
