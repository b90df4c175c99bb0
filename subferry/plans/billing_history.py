"""Billing history migration: a ledger of each subscription's bills and receipts, and its opening balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import money_cents
from subferry.operators.joins import lookup_join
from subferry.operators.ordering import SlicedWindow, row_number
from subferry.plans.accounts import ACCOUNT_KEY
from subferry.plans.bills import BILL, PRINT_CONTENT, RECEIPT, is_bill
from subferry.plans.clients import add_clients
from subferry.reports.billing import orphan_bill_relink
from subferry.session import run_concurrently
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PRINT
from subferry.sources.outputs import SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_tables
from subferry.sources.target import Release, Target

LEDGER = Table(
    "ledger",
    "ord bigint, doc_type, amount_cents bigint, subscription_id, relinked boolean, printed_at timestamp",
)
DOCUMENT_QUARANTINE = Table(
    "document_quarantine",
    f"{LEDGER.layout}, account_number, account_name, amount_due, outcome",
)
OPENING_BALANCE = Table("opening_balance", "subscription_id, opening_cents bigint")


class LoadReconciliationError(RuntimeError):
    """Raised when a print record is missing from the output or stored more than once."""


def link_documents_to_subscriptions(
    prints_df: DataFrame, subscriptions_df: DataFrame, relinks_df: DataFrame
) -> DataFrame:
    """Return each distinct print record with its ``subscription_id``, ``amount_cents`` and ``outcome``.

    ``relinks_df`` maps some ``ord`` values to a ``relinked_account``, used as a fallback when the record's own
    account has no subscription.
    """
    ids_df = subscriptions_df.select(
        F.col("id").alias("account_number"), F.col("id").alias("own_id")
    )
    fallback_df = lookup_join(
        relinks_df,
        ids_df.toDF("relinked_account", "relinked_id"),
        ["relinked_account"],
        "ord",
        "inner",
    )
    document_window = SlicedWindow(prints_df, PRINT_CONTENT, ["ord"], drop_copies=True)
    numbered_df = document_window.with_columns(prints_df, print_number=row_number())
    joined_df = lookup_join(
        numbered_df, ids_df, ACCOUNT_KEY, "ord", like=prints_df
    ).join(fallback_df, "ord", "left")
    derived_cols = {
        "subscription_id": F.coalesce("own_id", "relinked_id"),
        "relinked": F.col("own_id").isNull() & F.col("relinked_id").isNotNull(),
        "amount_cents": money_cents(F.col("amount_due")),
    }
    outcome = (
        F.when(F.col("print_number") > 1, "reprint")
        .when(
            ~F.coalesce(F.col("doc_type").isin(BILL, RECEIPT), F.lit(False)),
            "other_type",
        )
        .when(F.col("amount_cents").isNull(), "bad_amount")
        .when(F.col("printed_at").isNull(), "no_date")
        .when(F.col("subscription_id").isNull(), "no_subscription")
        .otherwise("loaded")
    )
    return (
        joined_df.withColumns(derived_cols)
        .withColumn("outcome", outcome)
        .select(DOCUMENT_QUARANTINE.columns)
    )


def validate_stored_exactly_once(prints_df: DataFrame, release: Release) -> None:
    """Raise unless every print record appears exactly once across the ledger and quarantine tables."""
    stored_df = (
        release.read(LEDGER)
        .select("ord")
        .union(release.read(DOCUMENT_QUARANTINE).select("ord"))
    )
    flagged_df = prints_df.select("ord", F.lit(0).alias("stored")).union(
        stored_df.withColumn("stored", F.lit(1))
    )
    if (
        mismatch := flagged_df.groupBy("ord")
        .agg(F.sum("stored").alias("times"))
        .filter(F.col("times") != 1)
        .first()
    ):
        raise LoadReconciliationError(
            f"the printed row {mismatch.ord} is stored {mismatch.times} times"
        )


def migrate_bills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the clients, link every printed bill and receipt to its subscription, and compute opening balances.

    A document with an unknown account is relinked to the account that uniquely matches its login name. Reprints,
    other document types and documents missing an amount, timestamp or subscription are quarantined. Subscriptions,
    ledger, balances and quarantine are published in one release. The last three are rebuilt from the full extract,
    so reruns create no duplicates. Returns every document as stored; loaded documents also include their
    subscription's ``opening_cents`` (bills minus receipts).
    """
    prints_df, clients_df = read_tables(spark, source, LEGACY_PRINT, LEGACY_CLIENT)
    with Target(spark, target, source).publishing() as draft:
        relinks_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                orphan_bill_relink(spark, source)
                .select("ord", "relinked_account")
                .dropna()
            ),
            lambda: add_clients(draft, clients_df),
        )
        destination = F.when(F.col("outcome") == "loaded", LEDGER.name).otherwise(
            DOCUMENT_QUARANTINE.name
        )
        linked_df = link_documents_to_subscriptions(
            prints_df, draft.read(SUBSCRIPTION), relinks_df
        )
        draft.split(
            [LEDGER, DOCUMENT_QUARANTINE],
            linked_df.withColumn("destination", destination),
            by="destination",
        )
        balance = F.sum(
            F.when(is_bill(), F.col("amount_cents")).otherwise(-F.col("amount_cents"))
        )
        draft.replace(
            OPENING_BALANCE,
            draft.read(LEDGER)
            .groupBy("subscription_id")
            .agg(balance.alias("opening_cents")),
        )
        validate_stored_exactly_once(prints_df, draft)

    loaded_df = lookup_join(
        draft.read(LEDGER), draft.read(OPENING_BALANCE), ["subscription_id"], "ord"
    )
    documents_df = loaded_df.withColumn("outcome", F.lit("loaded"))
    return documents_df.unionByName(
        draft.read(DOCUMENT_QUARANTINE), allowMissingColumns=True
    ).select(
        "ord",
        "doc_type",
        "amount_cents",
        "subscription_id",
        "relinked",
        "outcome",
        "opening_cents",
    )
