"""Reports on conflicts within and between legacy accounts that a migration would silently carry over."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subferry.functions.numbers import zero_if_null
from subferry.functions.text import is_non_empty, is_full_match, null_if_empty
from subferry.plans.accounts import (
    ACCOUNT_KEY,
    EDITABLE_FIELDS,
    account_rows,
    current_accounts,
)
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import read_table

COMPARED_FIELDS = (*EDITABLE_FIELDS, "date_entry")

IP_ADDRESS_PATTERN = r"\d{1,3}(\.\d{1,3}){3}"
UNASSIGNED_IP_ADDRESS = "0.0.0.0"


def first_last_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List the fields that differ between each account's first and last row.

    The normalised migration keeps the first row and the wide one the last, so they disagree on these fields.
    """
    row = F.struct("ord", *COMPARED_FIELDS)
    first_last_rows = (
        account_rows(read_table(spark, source, LEGACY_CLIENT))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min_by(row, "ord").alias("first"),
            F.max_by(row, "ord").alias("last"),
            F.count("*").alias("row_count"),
        )
    )
    first, last = F.col("first"), F.col("last")
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            first[field].alias("first_text"),
            last[field].alias("last_text"),
        )
        for field in COMPARED_FIELDS
    )
    compared = first_last_rows.filter(F.col("row_count") > 1).select(
        *ACCOUNT_KEY,
        F.inline(F.array(*comparisons)),
        first["ord"].alias("first_ord"),
        last["ord"].alias("last_ord"),
        "row_count",
    )
    return compared.filter(~F.col("first_text").eqNullSafe(F.col("last_text")))


def account_number_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find account numbers that differ only by surrounding spaces or leading zeros but would migrate separately.

    ``preferred`` is the variant with the most rows, with ties broken by first occurrence.
    """
    normalized_number = F.expr("trim(LEADING '0' FROM trim(account_number))")
    variants = (
        read_table(spark, source, LEGACY_CLIENT)
        .filter(normalized_number != "")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            normalized_number.alias("bare_number"),
            F.count("*").alias("row_count"),
            F.min("ord").alias("first_ord"),
        )
    )
    # Window partitions stay small: a number has only a few padding variants, regardless of its row count.
    number_window = Window.partitionBy("bare_number").orderBy(
        F.desc("row_count"), "first_ord"
    )
    number_window = number_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = variants.withColumns(
        {
            "preferred": F.first("account_number").over(number_window),
            "spellings": F.count("*").over(number_window),
        }
    )
    return ranked.filter(F.col("spellings") > 1).select(
        *ACCOUNT_KEY, "bare_number", "row_count", "preferred"
    )


def network_identity_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find network login names and IP addresses currently shared by multiple accounts on the same server."""
    address = F.col("ip_address")
    is_assigned = is_full_match(address, IP_ADDRESS_PATTERN) & (
        address != UNASSIGNED_IP_ADDRESS
    )
    identity_cols = {
        "account_name": null_if_empty(F.col("account_name")),
        "ip_address": F.when(is_assigned, address),
    }
    accounts = current_accounts(
        read_table(spark, source, LEGACY_CLIENT), "server_location", *identity_cols
    )
    identities = accounts.withColumns(identity_cols).unpivot(
        [*ACCOUNT_KEY, "server_location"], list(identity_cols), "field", "value"
    )
    identity_counts = (
        identities.dropna()
        .groupBy("server_location", "field", "value")
        .agg(
            F.count("*").alias("accounts"),
            F.min("account_number").alias("first_account"),
            F.max("account_number").alias("last_account"),
        )
    )
    return identity_counts.filter(F.col("accounts") > 1)


def weak_password_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the current network passwords on each server that should be reset rather than migrated.

    Each account falls into the first matching category: ``missing``, ``guessable`` (equal to its number or
    login name), ``shared`` (with any other account on the server) or ``other``. Only counts are output.
    """
    password = F.col("password")
    accounts = current_accounts(
        read_table(spark, source, LEGACY_CLIENT),
        "server_location",
        "account_name",
        "password",
    )
    is_guessable = is_non_empty(password) & password.isin(
        F.col("account_number"), F.col("account_name")
    )
    password_counts = accounts.groupBy("server_location", password).agg(
        F.count("*").alias("holders"),
        F.count_if(~is_non_empty(password)).alias("missing"),
        F.count_if(is_guessable).alias("guessable"),
    )
    remaining_count = F.col("holders") - F.col("missing") - F.col("guessable")
    return password_counts.groupBy("server_location").agg(
        F.sum("holders").alias("accounts"),
        F.sum("missing").alias("missing"),
        F.sum("guessable").alias("guessable"),
        zero_if_null(F.sum(F.when(F.col("holders") > 1, remaining_count))).alias(
            "shared"
        ),
        zero_if_null(F.sum(F.when(F.col("holders") == 1, remaining_count))).alias(
            "other"
        ),
    )
