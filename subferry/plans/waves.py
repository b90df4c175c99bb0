"""Phased cutover: locations are migrated in waves, and any wave can be rolled back.

Waves are numbered from 1 in publication order. Each records the rows it inserted and replaced
in the same release as its data.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import PILOT_SERVERS
from subferry.operators.joins import lookup_join
from subferry.operators.loads import anti_join
from subferry.operators.rejects import accepted_rows, violates_any_rule
from subferry.plans.catalog import inserted_by
from subferry.plans.clients import (
    WAVES_PROGRESS_KEY,
    add_clients,
    add_import_log,
    is_selected,
)
from subferry.plans.screening import client_rules
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import (
    CLIENT_REJECTS,
    DETAIL,
    IMPORT_LOG,
    INSTALLATION,
    PROFILE,
    SUBSCRIPTION,
)
from subferry.sources.tables import Table, read_table
from subferry.sources.target import Release, Target

WAVE_SUBSCRIPTIONS = Table("wave_subscriptions", "wave bigint, id")
# Orphaned detail rows overwritten by a wave, saved for rollback.
WAVE_REPLACED_DETAILS = Table("wave_replaced_details", f"wave bigint, {DETAIL.layout}")


def publish_wave(target: Target, clients: DataFrame, servers: Sequence[str]) -> Release:
    """Load the clients of ``servers`` as the next wave, extending the import log and quarantine of earlier waves."""
    with target.publishing() as draft:
        draft.progress.setdefault(WAVES_PROGRESS_KEY, []).append(
            {"servers": list(servers), "undone": False}
        )
        wave = F.lit(len(draft.progress[WAVES_PROGRESS_KEY]))
        details = draft.read(DETAIL)
        add_import_log(draft, clients, servers)
        inserted = (
            add_clients(draft, clients, servers)
            .changes.select("id")
            .withColumn("wave", wave)
        )
        draft.append(WAVE_SUBSCRIPTIONS, inserted)
        draft.append(WAVE_REPLACED_DETAILS, details.join(inserted, "id"))
    return draft


def row_outcomes(
    clients: DataFrame, servers: Sequence[str], release: Release
) -> DataFrame:
    """Return the outcome of each client row in the load that produced ``release``."""
    inserted = release.read(SUBSCRIPTION).filter(inserted_by(release))
    exclusion_reason = F.when(~is_selected(servers), "filtered").when(
        violates_any_rule(client_rules()), "rejected"
    )
    rows = clients.select(
        "ord", "account_number", "server_location", exclusion_reason.alias("outcome")
    )
    loaded = lookup_join(
        accepted_rows(clients.filter(is_selected(servers)), client_rules()),
        inserted.select(F.col("id").alias("account_number"), "source_ord"),
        ["account_number"],
        "ord",
    )
    source_ord = F.col("source_ord")
    outcome = (
        F.when(source_ord.isNull(), "existing")
        .when(source_ord == F.col("ord"), "inserted")
        .otherwise("repeat")
    )
    return rows.filter(F.col("outcome").isNotNull()).union(
        loaded.withColumn("outcome", outcome).select(rows.columns)
    )


def migrate_selected_servers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    servers: Sequence[str] = PILOT_SERVERS,
) -> DataFrame:
    """Load the clients of ``servers`` as one wave; return the outcome of every source row.

    The outcome is ``filtered``, ``rejected``, ``existing`` (account already stored), ``inserted`` or ``repeat``
    (duplicate of an inserted account). Filtered and rejected rows never block a later row for the same account.
    """
    clients = read_table(spark, source, LEGACY_CLIENT)
    return row_outcomes(
        clients, servers, publish_wave(Target(spark, target, source), clients, servers)
    )


def undo_wave(spark: SparkSession, target: str, wave: int) -> DataFrame:
    """Delete the subscriptions that a wave inserted, along with their child rows; return their ids.

    Detail rows that the wave overwrote are restored. Other waves, the import log, the quarantine, logins
    and data already copied to the live database are unaffected. The four tables are updated atomically,
    and the rollback is idempotent.
    """
    with Target(spark, target).drafting() as draft:
        waves = draft.progress.get(WAVES_PROGRESS_KEY, [])
        if not 1 <= wave <= len(waves):
            raise LookupError(f"{target} has no wave {wave}; it has {len(waves)}")
        inserted, replaced = (
            draft.read(audit_table).filter(F.col("wave") == wave).drop("wave")
            for audit_table in (WAVE_SUBSCRIPTIONS, WAVE_REPLACED_DETAILS)
        )
        if not waves[wave - 1]["undone"]:
            for table in (SUBSCRIPTION, DETAIL, PROFILE, INSTALLATION):
                remaining = anti_join(draft.read(table), inserted, ["id"])
                draft.replace(
                    table,
                    remaining.unionByName(replaced) if table is DETAIL else remaining,
                )
            waves[wave - 1]["undone"] = True
            draft.publish()
    return inserted


def wave_outcomes(release: Release) -> DataFrame:
    """Return the ``state``, row counts and contact data of each id that has or had a subscription or a detail row.

    The state is ``kept`` or ``undone`` for subscriptions inserted by a wave, ``existing`` for other subscriptions,
    and ``leftover`` for an orphaned detail row.
    """
    undone = [
        number
        for number, wave in enumerate(release.progress.get(WAVES_PROGRESS_KEY, []), 1)
        if wave["undone"]
    ]
    wave_subscriptions = release.read(WAVE_SUBSCRIPTIONS)
    count_inputs = {
        "subscription_rows": release.read(SUBSCRIPTION),
        "detail_rows": release.read(DETAIL),
        "profile_rows": release.read(PROFILE),
        "installation_rows": release.read(INSTALLATION),
        "log_rows": release.read(IMPORT_LOG).withColumnRenamed("account_number", "id"),
        "reject_rows": release.read(CLIENT_REJECTS).withColumnRenamed(
            "account_number", "id"
        ),
        "kept": wave_subscriptions.filter(~F.col("wave").isin(undone)),
        "undone": wave_subscriptions.filter(F.col("wave").isin(undone)),
    }
    unioned = reduce(
        DataFrame.union,
        (
            df.select("id", F.lit(kind).alias("kind"))
            for kind, df in count_inputs.items()
        ),
    )
    counts = unioned.groupBy("id").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in count_inputs)
    )
    state = (
        F.when(F.col("kept") > 0, "kept")
        .when(F.col("subscription_rows") > 0, "existing")
        .when(F.col("undone") > 0, "undone")
        .when(F.col("detail_rows") > 0, "leftover")
    )
    classified = counts.withColumn("state", state).filter(F.col("state").isNotNull())
    return classified.join(release.read(DETAIL), "id", "left").select(
        *(
            "id",
            "state",
            "subscription_rows",
            "detail_rows",
            "profile_rows",
            "installation_rows",
        ),
        *("email", "address", "log_rows", "reject_rows"),
    )


def migration_rollback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    servers: Sequence[str] = PILOT_SERVERS,
) -> DataFrame:
    """Test a rollback on real data: migrate ``servers``, migrate everything else, then roll back the first wave.

    Returns the final state of every id, which shows that the later wave and both logs are unaffected.
    """
    target_store = Target(spark, target, source)
    clients = read_table(spark, source, LEGACY_CLIENT)
    pilot_wave = len(
        publish_wave(target_store, clients, servers).progress[WAVES_PROGRESS_KEY]
    )
    publish_wave(target_store, clients, ())
    undo_wave(spark, target_store.folder, pilot_wave)
    return wave_outcomes(target_store.latest())
