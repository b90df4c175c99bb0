"""Group accounts linked by shared email addresses and phone numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subferry.functions.contacts import (
    normalize_email,
    split_phone_numbers,
    normalize_phone_numbers,
)
from subferry.operators.components import connected_components
from subferry.operators.joins import SaltedJoin
from subferry.plans.accounts import ACCOUNT_KEY, account_rows
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table

# A contact value shared by more accounts than this is a placeholder or an agent's, so it is no evidence of a link.
MAX_ACCOUNTS_PER_CONTACT = 20


def build_contact_links(clients: DataFrame, max_holders: int) -> DataFrame:
    """For each shared contact value, return an edge from its smallest account number to each of its other accounts."""
    phone_numbers = normalize_phone_numbers(
        split_phone_numbers(F.coalesce("contact_number", F.lit("")))
    )
    values = F.explode(
        F.array_append(phone_numbers, normalize_email(F.col("email")))
    ).alias("value")
    contacts = (
        account_rows(clients)
        .select(*ACCOUNT_KEY, values)
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    # max_holders + 1 accounts are enough to detect a placeholder. Spark also applies this rank limit before
    # the shuffle, so a placeholder's many rows never end up in a single task.
    ranked = contacts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("value").orderBy(*ACCOUNT_KEY))
    )
    account_numbers = F.sort_array(F.collect_list("account_number")).alias("holders")
    accounts_by_contact = (
        ranked.filter(F.col("rank") <= max_holders + 1)
        .groupBy("value")
        .agg(account_numbers)
    )
    shared_contacts = accounts_by_contact.filter(
        F.size("holders").between(2, max_holders)
    )
    return shared_contacts.select(
        F.col("holders")[0], F.explode(F.slice("holders", 2, max_holders))
    )


def group_linked_accounts(links: DataFrame) -> DataFrame:
    """Return each linked account with the smallest account number and the size of its connected component."""
    members = materialize(
        connected_components(links).toDF("account_number", "component")
    )
    groups = members.groupBy("component").agg(
        F.min(*ACCOUNT_KEY).alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        SaltedJoin(members, ["component"])
        .join(members, groups, "account_number")
        .drop("component")
    )


def linked_account_groups(
    spark: SparkSession, source: str, max_holders: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Group accounts connected, directly or transitively, by shared email addresses or phone numbers.

    Uses every row of each account. ``group_id`` is the smallest account number in the group, and an
    unlinked account forms a group of one.
    """
    clients = read_table(spark, source, LEGACY_CLIENT)
    linked = group_linked_accounts(build_contact_links(clients, max_holders))
    accounts = account_rows(clients).select(*ACCOUNT_KEY).distinct()
    return accounts.join(linked, ACCOUNT_KEY, "left").select(
        *ACCOUNT_KEY,
        F.coalesce("group_id", "account_number").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
