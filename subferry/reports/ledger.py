"""Reports on account balances, rebuilt from printed bills and receipts. All amounts are in cents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import RUN_TIME
from subferry.functions.dates import timestamp_literal, utc_date
from subferry.functions.numbers import money_cents
from subferry.operators.ordering import SlicedWindow, key_sum, row_number, running_sum
from subferry.plans.accounts import ACCOUNT_KEY, account_rows, current_accounts
from subferry.plans.bills import (
    PRINT_CONTENT,
    PRINT_ORDER,
    billing_aggregates,
    dated_bills_and_receipts,
    parse_documents,
    documents,
    is_bill,
    deduplicate_by_ord,
)
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PRINT
from subferry.sources.tables import read_table, read_tables


def balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the balance stated in each account's last client row with its bills minus its receipts.

    ``state`` is ``no_client``, ``no_balance`` (the stated balance cannot be parsed), ``equal`` or ``differs``.
    """
    prints, clients = read_tables(spark, source, LEGACY_PRINT, LEGACY_CLIENT)
    totals = (
        documents(account_rows(prints)).groupBy(*ACCOUNT_KEY).agg(*billing_aggregates())
    )
    balances = current_accounts(clients, "balance").withColumn(
        "stated", money_cents(F.col("balance"))
    )
    difference = F.col("stated") - (F.col("billed") - F.col("received"))
    state = (
        F.when(F.col("ord").isNull(), "no_client")
        .when(difference.isNull(), "no_balance")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    compared = totals.join(balances, ACCOUNT_KEY, "left")
    return compared.select(
        *totals.columns, "stated", difference.alias("difference"), state.alias("state")
    )


def account_statement(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each account's ledger in print order, with line numbers and a running balance."""
    prints = account_rows(read_table(spark, source, LEGACY_PRINT)).filter(
        F.col("printed_at").isNotNull()
    )
    amount = F.col("amount_cents")
    entries = parse_documents(prints).withColumn(
        "change_cents", F.when(is_bill(), amount).otherwise(-amount)
    )
    lines = SlicedWindow(
        prints, ACCOUNT_KEY, PRINT_ORDER, drop_copies=True
    ).with_columns(
        entries,
        line_number=row_number(),
        balance_cents=running_sum(F.col("change_cents")),
    )
    return lines.select(
        "ord",
        *ACCOUNT_KEY,
        "printed_at",
        "doc_type",
        "line_number",
        "change_cents",
        "balance_cents",
    )


def receivables_aging(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the bills still open at ``run_time``, with their outstanding amount and age in days.

    An account's receipts and negative bills are applied to its oldest bills first (FIFO), regardless of payment date.
    """
    prints = account_rows(read_table(spark, source, LEGACY_PRINT)).filter(
        F.col("printed_at") < timestamp_literal(run_time)
    )
    amount, zero = F.col("amount_cents"), F.lit(0)
    charge = F.when(is_bill(), F.greatest(amount, zero)).otherwise(zero)
    credit = F.when(is_bill(), F.greatest(-amount, zero)).otherwise(amount)
    entries = (
        parse_documents(prints)
        .withColumns({"amount_cents": charge, "credit": credit})
        .drop("doc_type")
    )
    entries_with_totals = SlicedWindow(
        prints, ACCOUNT_KEY, PRINT_ORDER, drop_copies=True
    ).with_columns(
        entries, charged=running_sum(amount), credited=key_sum(F.col("credit"))
    )
    bills = entries_with_totals.select(
        "ord",
        *ACCOUNT_KEY,
        amount,
        F.least(amount, F.col("charged") - F.greatest("credited", zero)).alias(
            "open_cents"
        ),
        F.datediff(
            utc_date(timestamp_literal(run_time)), utc_date(F.col("printed_at"))
        ).alias("age_days"),
    )
    return bills.filter(F.col("open_cents") > 0)


def reprinted_documents(spark: SparkSession, source: str) -> DataFrame:
    """List bills and receipts that were reprinted under a new ``ord`` and so are double-counted in the ledgers.

    ``excess_cents`` is the amount the reprints add to the account's balance, or null if it cannot be parsed.
    """
    prints = deduplicate_by_ord(
        dated_bills_and_receipts(read_table(spark, source, LEGACY_PRINT))
    )
    originals = prints.groupBy(*PRINT_CONTENT).agg(
        F.min("ord").alias("ord"), (F.count("*") - 1).alias("reprints")
    )
    excess = (
        F.col("reprints")
        * money_cents(F.col("amount_due"))
        * F.when(is_bill(), 1).otherwise(-1)
    )
    reprinted = originals.filter(F.col("reprints") > 0)
    return reprinted.select(
        "ord",
        *ACCOUNT_KEY,
        "printed_at",
        "doc_type",
        "reprints",
        excess.alias("excess_cents"),
    )
