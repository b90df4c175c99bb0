"""Login access repair: provisioning skips existing logins, and deleted logins leave orphaned links and roles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.text import concat_matching_labels, null_if_empty
from subferry.operators.joins import lookup_join
from subferry.operators.loads import anti_join
from subferry.plans.logins import SNAPSHOT_LOGIN_ID, SUBSCRIBER_ROLE_ID
from subferry.session import run_concurrently
from subferry.sources.inputs import LIVE_LINK, LIVE_ROLE
from subferry.sources.outputs import SUBSCRIPTION, USER, USER_ROLE, USER_SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Draft, Target

# Audit tables: links and roles removed by any run, and those added by the last. Each row has a subscription or a role.
BROKEN_ACCESS = Table(
    "broken_access",
    "user_id bigint, subscription_id, role_id bigint, reasons, release bigint",
)
GRANTED_ACCESS = Table(
    "granted_access", "user_id bigint, subscription_id, role_id bigint"
)

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def _current_access_rows(draft: Draft, table: Table, snapshot: Table) -> DataFrame:
    """Return the target's links or roles, plus the snapshot's if no repair has imported them yet.

    A snapshot row is flagged ``is_stale`` if its login was deleted and provisioning has since reused the id.
    """
    target_df = draft.read(table).withColumn("is_stale", F.lit(False))
    if draft.holds(BROKEN_ACCESS):
        return target_df
    is_stale = F.coalesce(
        F.col("user_id") > draft.progress.get(SNAPSHOT_LOGIN_ID), F.lit(False)
    )
    return target_df.union(
        read_table(draft.target.spark, draft.target.baseline, snapshot).withColumn(
            "is_stale", is_stale
        )
    )


def _validate_access_rows(draft: Draft, table: Table, snapshot: Table) -> DataFrame:
    """Check the referential integrity of links or roles and add failure ``reasons``, null for valid rows."""
    df = access_df = _current_access_rows(draft, table, snapshot)
    logins_df = draft.read(USER).select(
        F.col("id").alias("user_id"), F.lit(True).alias("has_login")
    )
    df = lookup_join(df, logins_df, ["user_id"], table.columns[1])
    rules = {"no_login": F.col("has_login").isNull() | F.col("is_stale")}
    if "subscription_id" in table.columns:
        subscriptions_df = draft.read(SUBSCRIPTION).select(
            F.col("id").alias("subscription_id"), F.lit(True).alias("is_known")
        )
        df = lookup_join(
            df, subscriptions_df, ["subscription_id"], "user_id", like=access_df
        )
        rules["no_subscription"] = F.col("is_known").isNull()
    return materialize(
        df.select(*table.columns, concat_matching_labels(rules).alias("reasons"))
    )


def _repair_access_rows(
    draft: Draft, table: Table, snapshot: Table, due: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``table`` with the valid rows plus any missing ``due`` rows. Return the removed and added rows."""
    validated_df = _validate_access_rows(draft, table, snapshot)
    valid_df = validated_df.filter(F.col("reasons").isNull()).select(table.columns)
    added_df = materialize(
        anti_join(due.select(table.columns), valid_df, table.columns)
    )
    draft.replace(table, valid_df.union(added_df))
    return validated_df.filter(F.col("reasons").isNotNull()), added_df


def login_access_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove orphaned links and roles, and backfill any missing link or role for subscriber logins.

    A subscriber login is a verified login whose username is a subscription id. Removed rows are appended to
    ``broken_access`` with their reasons. Returns one row per login with its additions and removals, and its
    resulting link count and roles. Logins themselves are not modified, and a rerun adds and removes no access.
    """
    with Target(spark, target, source).publishing() as draft:
        users_df = draft.read(USER).select(
            F.col("id").alias("user_id"), "username", "verified"
        )
        subscribers_df = users_df.filter("verified").join(
            draft.read(SUBSCRIPTION), F.col("username") == F.col("id"), "left_semi"
        )
        required_df = subscribers_df.withColumns(
            {"subscription_id": F.col("username"), "role_id": F.lit(SUBSCRIBER_ROLE_ID)}
        )
        table_pairs = ((USER_SUBSCRIPTION, LIVE_LINK), (USER_ROLE, LIVE_ROLE))
        removed_dfs, added_dfs = zip(
            *run_concurrently(
                spark,
                *(
                    partial(_repair_access_rows, draft, *pair, required_df)
                    for pair in table_pairs
                )
            )
        )
        draft.append(
            BROKEN_ACCESS,
            _union_by_name(*removed_dfs).withColumn("release", F.lit(draft.number)),
        )
        draft.replace(GRANTED_ACCESS, _union_by_name(*added_dfs))

    access_by_status = {
        "added": draft.read(GRANTED_ACCESS),
        "removed": draft.read(BROKEN_ACCESS).filter(F.col("release") == draft.number),
        "held": _union_by_name(draft.read(USER_SUBSCRIPTION), draft.read(USER_ROLE)),
    }
    combined_df = reduce(
        _union_by_name,
        (
            df.withColumn("fact", F.lit(status))
            for status, df in access_by_status.items()
        ),
    )
    links = {
        status: F.when(F.col("fact") == status, F.col("subscription_id"))
        for status in access_by_status
    }
    roles = {
        status: F.when(F.col("fact") == status, F.col("role_id"))
        for status in access_by_status
    }
    summary_df = combined_df.groupBy("user_id").agg(
        (F.count(links["added"]) > 0).alias("link_added"),
        (F.count(roles["added"]) > 0).alias("role_added"),
        F.count(links["removed"]).alias("links_removed"),
        F.count(links["held"]).alias("links"),
        null_if_empty(
            F.concat_ws(",", F.sort_array(F.collect_list(roles["held"])))
        ).alias("role_ids"),
    )
    return (
        users_df.drop("verified")
        .join(summary_df, "user_id", "left")
        .fillna(False)
        .fillna(0)
    )
