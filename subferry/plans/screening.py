"""Validation rules for legacy rows, and the quarantine tables for rejected rows.

The wide migration rejects fewer rows than the normalised one, because it copies names and contact
data without validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import parse_integer
from subferry.functions.patterns import has_dangling_escape
from subferry.operators.rejects import Rules, violates_any_rule, rejected_rows
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PLAN
from subferry.sources.outputs import CLIENT_REJECTS, PLAN_REJECTS
from subferry.sources.tables import read_table
from subferry.sources.target import Target


def _not_null_rules(*columns: str) -> Rules:
    return {f"null_{column}": F.col(column).isNull() for column in columns}


def client_rules() -> Rules:
    """Return the normalised migration's client rejection rules. Empty strings and unparseable dates are allowed."""
    required = _not_null_rules(
        "client_name", "date_entry", "contact_number", "email", "account_number"
    )
    return {**required, "bad_profile": has_dangling_escape(F.col("profile"))}


def wide_client_rules() -> Rules:
    """Return the wide migration's client rejection rules."""
    return {
        **_not_null_rules("date_entry", "account_number"),
        "bad_profile": has_dangling_escape(F.col("profile")),
    }


def wide_plan_rules() -> Rules:
    """Return the wide migration's plan rejection rules. Unparseable speeds and rate limits are allowed."""
    return {
        **_not_null_rules("speed", "tx", "rx"),
        "bad_price": parse_integer(F.col("price")).isNull(),
    }


def plan_rules() -> Rules:
    """Return the normalised migration's plan rejection rules, which also require a name for the description."""
    return {**wide_plan_rules(), **_not_null_rules("name")}


def quarantined_clients(clients: DataFrame, rules: Rules) -> DataFrame:
    """Return the client rows that violate ``rules``, with only the columns needed to locate them in the extract."""
    rejected = rejected_rows(clients, rules).withColumn(
        "stops_wide", violates_any_rule(wide_client_rules())
    )
    return rejected.select(CLIENT_REJECTS.columns)


def quarantined_plans(plans: DataFrame, rules: Rules) -> DataFrame:
    """Return the plan rows that violate ``rules``."""
    rejected = rejected_rows(plans, rules).withColumn(
        "stops_wide", violates_any_rule(wide_plan_rules())
    )
    return rejected.select(PLAN_REJECTS.columns)


def client_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine every client row that a migration would reject, so it can be fixed beforehand.

    ``reasons`` lists every violated rule; ``stops_wide`` indicates whether the wide migration also rejects the row.
    """
    rejected = quarantined_clients(
        read_table(spark, source, LEGACY_CLIENT), client_rules()
    )
    return Target(spark, target).store(CLIENT_REJECTS, rejected)


def plan_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine every plan row that a migration would reject. See ``client_rejects``."""
    rejected = quarantined_plans(read_table(spark, source, LEGACY_PLAN), plan_rules())
    return Target(spark, target).store(PLAN_REJECTS, rejected)
