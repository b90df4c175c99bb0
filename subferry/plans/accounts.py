"""Account-level tables built from the multiple rows that the legacy system stores per account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.contacts import PHONE_LENGTH_RANGE, is_valid_email
from subferry.functions.text import ascii_digits, is_non_empty
from subferry.operators.ordering import (
    SlicedWindow,
    key_sum,
    next_row,
    previous_row,
    row_number,
    running_sum,
)
from subferry.operators.picking import last_non_null_per_key, last_per_key
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Target

ACCOUNT_KEY = ["account_number"]

# Fields that staff edit over an account's lifetime.
EDITABLE_FIELDS = (
    "client_name",
    "server_location",
    "address",
    "contact_number",
    "email",
    "status",
    "profile",
)
# A change to any of these fields starts a new version in the account history.
TRACKED_FIELDS = ("status", "profile", "server_location")

ACCOUNT_ID = Table(
    "account_id", "account_number, first_ord bigint, counter_id bigint, dense_id bigint"
)
GOLDEN_ACCOUNT = Table(
    "golden_account",
    "account_number, client_name, server_location, address, facebook, contact_number, email, status, profile, "
    "row_count bigint",
)
ACCOUNT_HISTORY = Table(
    "account_history",
    "account_number, version bigint, status, profile, server_location, valid_from timestamp, "
    "valid_to timestamp, row_count bigint",
)


def account_rows(clients_df: DataFrame) -> DataFrame:
    """Return the client rows with a non-null account number. Any string is accepted as is, even an empty one."""
    return clients_df.filter(F.col("account_number").isNotNull())


def current_accounts(clients_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``ord`` and ``columns`` from each account's latest row by ``ord``, plus the account's ``row_count``."""
    return last_per_key(
        account_rows(clients_df).select(*ACCOUNT_KEY, "ord", *columns), ACCOUNT_KEY
    )


def assign_account_ids(clients_df: DataFrame) -> DataFrame:
    """Assign two surrogate ids per account in extract order: its first row's number and its rank among accounts.

    A marker row for each account sorts directly after the account's first row, so a single ordered pass counts
    both rows and accounts.
    """
    account_rows_df = account_rows(clients_df)
    row_markers_df = account_rows_df.select("ord", F.lit(0).alias("is_account"))
    account_markers_df = (
        account_rows_df.groupBy(*ACCOUNT_KEY)
        .agg(F.min("ord").alias("ord"))
        .withColumn("is_account", F.lit(1))
    )
    numbered_df = SlicedWindow(row_markers_df, [], ["ord", "is_account"]).with_columns(
        account_markers_df.unionByName(row_markers_df, allowMissingColumns=True),
        counter_id=running_sum(1 - F.col("is_account")),
        dense_id=running_sum(F.col("is_account")),
    )
    return (
        numbered_df.filter(F.col("is_account") == 1)
        .withColumnRenamed("ord", "first_ord")
        .select(ACCOUNT_ID.columns)
    )


def account_surrogate_ids(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a crosswalk from account numbers to numeric surrogate ids that depend only on extract order."""
    return Target(spark, target).store(
        ACCOUNT_ID, assign_account_ids(read_table(spark, source, LEGACY_CLIENT))
    )


def _null_if_blank(field: str) -> Column:
    value = F.col(field)
    if field == "email":
        return F.when(is_valid_email(value), value)
    if field == "contact_number":
        return F.when(F.length(ascii_digits(value)) >= min(PHONE_LENGTH_RANGE), value)
    return F.when(is_non_empty(F.trim(value)), value)


def merge_accounts(clients_df: DataFrame) -> DataFrame:
    """Return one record per account with the latest valid value of each field. Blanks never overwrite a value."""
    fields = [
        name
        for name in GOLDEN_ACCOUNT.columns
        if name not in (*ACCOUNT_KEY, "row_count")
    ]
    return last_non_null_per_key(
        account_rows(clients_df),
        ACCOUNT_KEY,
        **{field: _null_if_blank(field) for field in fields}
    )


def golden_account_record(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each account's golden record, which may combine values from several source rows.

    To be used, an email address must be valid, a contact number must have at least six digits, and any
    other value must be non-empty after trimming spaces.
    """
    return Target(spark, target).store(
        GOLDEN_ACCOUNT, merge_accounts(read_table(spark, source, LEGACY_CLIENT))
    )


def build_account_history(clients_df: DataFrame) -> DataFrame:
    """Collapse each account's consecutive rows with identical tracked fields into versions, ordered by save time."""
    records_df = account_rows(clients_df).filter(F.col("saved_at").isNotNull())
    records_df = records_df.select(*ACCOUNT_KEY, "saved_at", "ord", *TRACKED_FIELDS)
    window = SlicedWindow(records_df, ACCOUNT_KEY, ["saved_at", "ord"])
    numbered_df = window.with_columns(
        records_df,
        before=previous_row(*TRACKED_FIELDS),
        place=row_number(),
        saves=key_sum(F.lit(1)),
    )
    changes_df = materialize(
        numbered_df.filter(~F.col("before").eqNullSafe(F.struct(*TRACKED_FIELDS))).drop(
            "before"
        )
    )
    versions_df = window.with_columns(
        changes_df, version=row_number(), next=next_row("saved_at", "place")
    )
    return versions_df.withColumns(
        {
            "valid_from": F.col("saved_at"),
            "valid_to": F.col("next.saved_at"),
            "row_count": F.coalesce(F.col("next.place"), F.col("saves") + 1)
            - F.col("place"),
        }
    ).select(ACCOUNT_HISTORY.columns)


def account_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's status, profile and server location.

    The current version has a null ``valid_to``. Reverting to earlier values starts a new version.
    """
    with Target(spark, target).publishing() as draft:
        draft.replace(
            ACCOUNT_HISTORY,
            build_account_history(read_table(spark, source, LEGACY_CLIENT)),
        )
    return draft.read(ACCOUNT_HISTORY)
