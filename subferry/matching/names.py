"""Fuzzy name matching between accounts at the same address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.text import squeezed
from subferry.operators.joins import SaltedJoin
from subferry.operators.ordering import SlicedWindow, key_sum
from subferry.operators.similarity import find_similar_pairs_within
from subferry.plans.accounts import ACCOUNT_KEY, current_accounts
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table

MAX_NAME_EDIT_DISTANCE = 2


def _find_accounts_sharing_address(clients: DataFrame) -> DataFrame:
    """Return the accounts that share an address, with normalized ``name`` and ``address``."""
    current = current_accounts(clients, "client_name", "address")
    normalized = (
        squeezed(F.col("client_name")).alias("name"),
        squeezed(F.col("address")).alias("address"),
    )
    accounts = materialize(current.select(*ACCOUNT_KEY, *normalized)).dropna()
    with_counts = SlicedWindow(accounts, ["address"], ACCOUNT_KEY).with_columns(
        accounts, crowd=key_sum(F.lit(1))
    )
    return materialize(with_counts.filter(F.col("crowd") > 1).drop("crowd"))


def find_similar_pairs(clients: DataFrame, max_edits: int) -> DataFrame:
    """Return the unique account pairs with the same address and names within ``max_edits``.

    Only distinct names are compared; their accounts are joined back afterwards.
    """
    accounts = _find_accounts_sharing_address(clients)
    name_counts = accounts.groupBy("address", "name").count()
    fuzzy_matches = find_similar_pairs_within(
        name_counts, ["address"], "name", "other", max_edits
    )
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "address", "name", F.col("name").alias("other"), F.lit(0)
    )

    name_join = SaltedJoin(accounts, ["address", "name"])
    partial_pairs = name_join.join(
        accounts, fuzzy_matches.union(exact_matches), "account_number", "inner"
    ).select(
        "address",
        F.col("other").alias("name"),
        F.col("account_number").alias("partner"),
        "distance",
    )
    account = F.col("account_number")
    partner = F.col("partner")
    pairs = name_join.join(partial_pairs, accounts, "partner", "inner").filter(
        (F.col("distance") > 0) | (partner < account)
    )
    return pairs.select(
        F.least(account, partner).alias("account_a"),
        F.greatest(account, partner).alias("account_b"),
        "distance",
    )


def similar_subscriber_pairs(
    spark: SparkSession, source: str, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Find likely duplicates: account pairs at the same address with a name edit distance of at most ``max_edits``.

    Uses each account's latest row, ignoring case and extra spaces. No pair is missed, regardless of how
    many accounts share an address.
    """
    return find_similar_pairs(read_table(spark, source, LEGACY_CLIENT), max_edits)
