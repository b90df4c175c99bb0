"""Impute connection types that are not in the code list, as an alternative to the default."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.text import normalize_text, null_if_empty
from subferry.models.classifier import fold, with_class_probabilities
from subferry.plans.accounts import ACCOUNT_KEY, current_accounts
from subferry.plans.lookups import CodeLists
from subferry.sources.inputs import LEGACY_CLIENT, TARGET_CODE
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_tables

UNLABELLED = "unlabelled"


def _extract_brand(plan_column: str) -> Column:
    """Extract the first word of a plan name. A product line usually has a single connection type."""
    return null_if_empty(F.regexp_extract(F.lower(plan_column), r"\p{L}+", 0))


def connection_type_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Predict each account's connection type from its plan and authentication mode.

    ``actual`` is the type in the account's latest row if it is in the code list. Otherwise, the account's
    ``fold`` is ``unlabelled``. Accounts in the ``test`` fold are held out for evaluating ``predicted``.
    """
    clients, codes = read_tables(spark, source, LEGACY_CLIENT, TARGET_CODE)
    features = {
        "plan": normalize_text(F.col("net_plan")),
        "brand": F.coalesce(_extract_brand("net_plan"), _extract_brand("profile")),
        "authentication": normalize_text(F.col("authentication_mode")),
    }
    current = current_accounts(
        clients, "connection_type", "net_plan", "profile", "authentication_mode"
    )
    resolved = CodeLists(codes).with_ids(
        current.withColumn("id", F.col("ord")), ["connection_type"]
    )
    is_labeled = F.col("connection_type_id").isNotNull()
    accounts = resolved.select(
        *ACCOUNT_KEY,
        F.when(is_labeled, fold()).otherwise(UNLABELLED).alias("fold"),
        F.when(is_labeled, F.col("connection_type")).alias("actual"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    probs = F.map_values("chances")
    prediction = F.get(
        F.map_keys("chances"),
        F.array_position(probs, F.array_max(probs)).cast("int") - 1,
    )
    scored = with_class_probabilities(materialize(accounts), list(features), "actual")
    return scored.select(*ACCOUNT_KEY, "fold", "actual", prediction.alias("predicted"))
