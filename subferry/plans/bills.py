"""Parse bills and receipts from the legacy print table, which stores amounts as text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import (
    is_money,
    money_cents,
    zero_if_null,
    money_to_cents,
)
from subferry.sources.inputs import LEGACY_PRINT
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Target

BILL = "BILL"
RECEIPT = "RECEIPT"

# Sort key for an account's documents. Print time comes first so that late-arriving rows sort correctly.
PRINT_ORDER = ["printed_at", "ord"]

# Rows that match on these columns but differ in ord are reprints of the same document.
PRINT_CONTENT = [
    "account_number",
    "account_name",
    "doc_type",
    "amount_due",
    "printed_at",
]

PRINTED_DOCUMENT = Table(
    "printed_document",
    "ord bigint, account_number, account_name, doc_type, amount_due, amount_cents bigint, printed_at timestamp",
)


def is_bill() -> Column:
    """Return a predicate that matches bills."""
    return F.col("doc_type") == BILL


def dated_bills_and_receipts(prints: DataFrame) -> DataFrame:
    """Filter to bills and receipts with a non-null ``printed_at``, without validating the amount."""
    return prints.filter(
        F.col("doc_type").isin(BILL, RECEIPT) & F.col("printed_at").isNotNull()
    )


def billing_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``billed`` and ``received`` totals in cents, defaulting to 0."""
    conditions = {"billed": is_bill(), "received": ~is_bill()}
    return [
        zero_if_null(F.sum(F.when(cond, F.col("amount_cents")))).alias(name)
        for name, cond in conditions.items()
    ]


def parse_documents(prints: DataFrame) -> DataFrame:
    """Parse bill and receipt amounts into ``amount_cents``, dropping unparseable rows and keeping duplicates."""
    amount = F.col("amount_due")
    valid_rows = prints.filter(F.col("doc_type").isin(BILL, RECEIPT) & is_money(amount))
    cents = money_to_cents(amount).alias("amount_cents")
    return valid_rows.select("ord", "account_number", "printed_at", "doc_type", cents)


def deduplicate_by_ord(prints: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows. Reprints have their own ``ord`` and are kept.

    Rows with the same ``ord`` are exact duplicates, so ``distinct`` is enough. Unlike selecting one row per
    ``ord``, it uses hash aggregation and allows all downstream filters to be pushed down to the scan.
    """
    return prints.distinct()


def documents(prints: DataFrame) -> DataFrame:
    """Return deduplicated bills and receipts with a parseable amount."""
    return deduplicate_by_ord(parse_documents(prints))


def bill_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated print rows of all document types, with amounts in cents (null if unparseable)."""
    deduplicated = deduplicate_by_ord(read_table(spark, source, LEGACY_PRINT))
    parsed = deduplicated.withColumn("amount_cents", money_cents(F.col("amount_due")))
    return Target(spark, target).store(PRINTED_DOCUMENT, parsed)
