"""Reports for cutover planning and post-migration validation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import SNAPSHOT_TIME
from subferry.functions.dates import timestamp_literal
from subferry.functions.numbers import zero_if_null
from subferry.functions.text import differing_fields
from subferry.operators.loads import first_row_per_new_key
from subferry.operators.ordering import SlicedWindow, key_sum, row_number, running_sum
from subferry.operators.rejects import violates_any_rule
from subferry.plans.accounts import ACCOUNT_KEY, EDITABLE_FIELDS, account_rows
from subferry.plans.screening import client_rules
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table
from subferry.sources.target import Target

# Maps each reconciled subscription column to its source column in the client table.
RECONCILED_FIELDS = {
    "name": "client_name",
    "note": "note",
    "server_name": "server_location",
    "registration_date": "date_entry",
}


def migration_waves(
    spark: SparkSession, source: str, target: str | None = None, waves: int = 10
) -> DataFrame:
    """Assign server locations to waves with similar numbers of unmigrated accounts, smallest locations first.

    Each wave is an allow-list for ``migrate_selected_servers``. An account belongs to the location of
    its first row. A location is never split, so a large one may leave later waves empty.
    """
    clients = account_rows(read_table(spark, source, LEGACY_CLIENT))
    rows = clients.select(F.col("account_number").alias("id"), "ord", "server_location")
    pending = first_row_per_new_key(
        rows, Target(spark, target, source).read(SUBSCRIPTION), ["id"]
    )
    pending_with_location = pending.filter(F.col("server_location").isNotNull())
    location_counts = materialize(
        pending_with_location.groupBy("server_location").agg(
            F.count("*").alias("accounts")
        )
    )

    account_count = F.col("accounts")
    size_window = SlicedWindow(location_counts, [], ["accounts", "server_location"])
    running_totals = size_window.with_columns(
        location_counts, so_far=running_sum(account_count), total=key_sum(account_count)
    )
    offsets = running_totals.withColumn(
        "accounts_before", F.col("so_far") - account_count
    )
    wave = 1 + F.call_function("div", waves * F.col("accounts_before"), F.col("total"))
    return offsets.select(
        "server_location", "accounts", "accounts_before", wave.cast("int").alias("wave")
    )


def changes_since_cutover(
    spark: SparkSession, source: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List the accounts that are ``new`` or ``changed`` in the legacy system since a snapshot was taken.

    Rerunning the migration would pick up new accounts but miss updates. Only the state at the
    snapshot and the latest state are compared, so reverted changes are not reported.
    """
    history = account_rows(read_table(spark, source, LEGACY_CLIENT)).filter(
        F.col("saved_at").isNotNull()
    )
    state = F.struct("ord", *EDITABLE_FIELDS)
    sort_key = F.struct("saved_at", "ord")
    states = history.groupBy(*ACCOUNT_KEY).agg(
        F.max_by(
            state,
            F.when(F.col("saved_at") < timestamp_literal(snapshot_time), sort_key),
        ).alias("old"),
        F.max_by(state, sort_key).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    compared = states.select(
        *ACCOUNT_KEY,
        F.when(old.isNull(), "new").otherwise("changed").alias("change_kind"),
        F.when(old.isNotNull(), differing_fields(old, new, EDITABLE_FIELDS)).alias(
            "changed_columns"
        ),
        old["ord"].alias("old_ord"),
        new["ord"].alias("new_ord"),
    )
    return compared.filter(
        F.col("old_ord").isNull() | F.col("changed_columns").isNotNull()
    )


def migration_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile each legacy account's first accepted row with its target subscription, joined on account number.

    ``state`` is ``target_only``, ``rejected`` (no accepted row), ``missing`` (no subscription),
    ``differs`` (see ``differing_columns``) or ``equal``.
    """
    mapped_fields = F.struct(
        *(
            F.col(source_col).alias(target_col)
            for target_col, source_col in RECONCILED_FIELDS.items()
        )
    )
    accepted_ord = F.when(~violates_any_rule(client_rules()), F.col("ord"))
    rows = account_rows(read_table(spark, source, LEGACY_CLIENT)).select(
        F.col("account_number").alias("id"),
        mapped_fields.alias("copied"),
        accepted_ord.alias("ord"),
    )
    accounts = rows.groupBy("id").agg(
        F.min_by("copied", "ord").alias("legacy"), F.count("*").alias("source_rows")
    )
    subscriptions = (
        Target(spark, target, source)
        .read(SUBSCRIPTION)
        .select("id", F.struct(*RECONCILED_FIELDS).alias("stored"))
    )

    legacy_row = F.col("legacy")
    target_row = F.col("stored")
    differing_cols = F.when(
        legacy_row.isNotNull() & target_row.isNotNull(),
        differing_fields(legacy_row, target_row, RECONCILED_FIELDS),
    )
    state = (
        F.when(F.col("source_rows").isNull(), "target_only")
        .when(legacy_row.isNull(), "rejected")
        .when(target_row.isNull(), "missing")
        .when(F.col("differing_columns").isNotNull(), "differs")
        .otherwise("equal")
    )
    compared = accounts.join(subscriptions, "id", "full").withColumn(
        "differing_columns", differing_cols
    )
    source_row_count = zero_if_null(F.col("source_rows")).alias("source_rows")
    return compared.select(
        "id", state.alias("state"), "differing_columns", source_row_count
    )


def verification_sample(
    spark: SparkSession, source: str, target: str | None = None, one_in: int = 50
) -> DataFrame:
    """Take a stratified sample of 1 / ``one_in`` of each server's subscriptions (at least one) for manual review.

    The rows with the lowest SHA-256 digest of their id are selected, so an auditor can reproduce the
    sample with any tool.
    """
    subscriptions = Target(spark, target, source).read(SUBSCRIPTION)
    hashed = subscriptions.select(
        "id", "server_name", "name", F.sha2("id", 256).alias("digest")
    )
    digest_window = SlicedWindow(hashed, ["server_name"], ["digest"])
    ranked = digest_window.with_columns(
        hashed, draw=row_number(), stratum_rows=key_sum(F.lit(1))
    )
    return ranked.filter((F.col("draw") - 1) * one_in < F.col("stratum_rows")).drop(
        "digest"
    )
