"""Disconnection risk scoring to flag active accounts that resemble disconnected ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import CENTS_PER_UNIT, money_cents
from subferry.functions.text import normalize_text
from subferry.models.classifier import fold, with_class_probabilities
from subferry.plans.accounts import ACCOUNT_KEY, current_accounts
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table

ACTIVE = "Active"
DISCONNECTED = "Disconnected"

# Clip months owed to this range (negative means credit); more extreme values add no signal.
_MONTHS_OWED_RANGE = (-2.0, 12.0)


def _build_features() -> dict[str, Column]:
    """Build debt, payment status and disconnection mode features. Numbers are rounded to reduce cardinality."""
    balance = F.col("balance")
    months = F.col("months_owed")
    min_months, max_months = map(F.lit, _MONTHS_OWED_RANGE)
    return {
        "log_balance": F.round(
            F.signum(balance) * F.log10(1 + F.abs(balance) / CENTS_PER_UNIT), 1
        ),
        "months": F.when(
            months.isNotNull(),
            F.round(F.least(F.greatest(months, min_months), max_months), 1),
        ),
        "log_months": F.round(F.log1p(F.greatest(months, F.lit(0.0))), 1),
        "debt_unknown": months.isNull(),
        "payment": normalize_text(F.col("payment_status")),
        "mode": normalize_text(F.col("disconnection_mode")),
    }


def disconnection_risk(spark: SparkSession, source: str) -> DataFrame:
    """Score each active or disconnected account from 0 to 1 by how closely it resembles disconnected accounts.

    Review active accounts with a high ``risk`` before provisioning a login. Uses each account's latest
    row. Accounts whose ``fold`` is ``test`` are held out for evaluating the score.
    """
    columns = (
        "status",
        "balance",
        "amount_due",
        "payment_status",
        "disconnection_mode",
    )
    current = current_accounts(read_table(spark, source, LEGACY_CLIENT), *columns)
    balances = (
        current.filter(F.col("status").isin(ACTIVE, DISCONNECTED))
        .withColumn("balance", money_cents(F.col("balance")))
        .withColumn(
            "months_owed", F.try_divide("balance", money_cents(F.col("amount_due")))
        )
    )
    features = _build_features()
    accounts = balances.select(
        *ACCOUNT_KEY,
        fold().alias("fold"),
        (F.col("status") == DISCONNECTED).alias("disconnected"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    risk = F.coalesce(F.try_element_at("chances", F.lit(True)), F.lit(0.0))
    scored = with_class_probabilities(
        materialize(accounts), list(features), "disconnected"
    )
    return scored.select(*ACCOUNT_KEY, "fold", "disconnected", risk.alias("risk"))
