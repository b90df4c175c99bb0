"""The earlier migration, which upserts every client into one wide table, and its conversion to the normalised model.

Unlike the normalised migration, it keeps each account's latest row, overwrites existing rows, copies
contact data without validation and parses the sign-up date before storing it.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import RUN_TIME
from subferry.functions.contacts import valid_phone_or_null
from subferry.functions.dates import timestamp_literal, parse_date, utc_date
from subferry.functions.text import differing_fields
from subferry.operators.joins import prepare_lookup_join, build_skew_reference
from subferry.operators.loads import anti_join, prune_by_batch_keys, semi_join_batch
from subferry.operators.picking import last_per_key
from subferry.operators.rejects import accepted_rows, violates_any_rule
from subferry.plans.clients import (
    DEFAULT_CODE_ID,
    DEFAULT_PLAN_ID,
    detail_rows,
    with_children,
)
from subferry.plans.lookups import CodeLists, build_plan_lookup
from subferry.plans.screening import quarantined_clients, wide_client_rules
from subferry.plans.summary import (
    Load,
    observe_change_counts,
    observe_source_counts,
    summarize,
)
from subferry.plans.wide_catalog import (
    GROUPING_LOOKUP,
    SERVER_LOOKUP,
    UNKNOWN_ID,
    WIDE_LOOKUPS,
    WideLookup,
    add_wide_groupings,
    add_wide_plans,
    add_wide_servers,
    get_lookup_states,
)
from subferry.session import run_concurrently
from subferry.sources import outputs
from subferry.sources.inputs import (
    LEGACY_CLIENT,
    LEGACY_GROUP,
    LEGACY_PLAN,
    LEGACY_SERVER,
)
from subferry.sources.outputs import WIDE_SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import read_table, read_tables
from subferry.sources.target import Draft, Release, Target

# Fallback status id for wide rows whose status text has no match in the code lists.
DEFAULT_STATUS_ID = 8

# Wide columns that are copied unchanged, mapped to their source client columns.
COLUMN_MAPPING = {
    "email": "email",
    "billing_address": "address",
    "fb_link": "facebook",
    "cpnum_1": "contact_number",
    "installation_address": "address",
    "name": "client_name",
    "sub_mode": "subscription_mode",
    "dc_mode": "disconnection_mode",
    "conn_type": "connection_type",
    "note": "note",
    "acc_name": "account_name",
}


def _accepted_clients(clients: DataFrame) -> DataFrame:
    return accepted_rows(clients, wide_client_rules()).withColumnsRenamed(
        {"account_number": "id", "ord": "source_ord"}
    )


def _with_copies(clients: DataFrame) -> DataFrame:
    return clients.withColumns(
        {wide_col: F.col(client_col) for wide_col, client_col in COLUMN_MAPPING.items()}
    )


def _with_catalog_ids(
    changes: DataFrame, release: Release, like: DataFrame, is_batch: bool
) -> DataFrame:
    """Resolve each lookup to its smallest matching id or its default. If its table is missing, keep the stored id."""

    def build_name_lookup(
        lookup: WideLookup, column: str
    ) -> Callable[[DataFrame], DataFrame]:
        entries = (
            release.read(lookup.table).select(*lookup.key, "id").toDF(column, "id")
        )
        if is_batch and release.knows(lookup.table):
            entries = prune_by_batch_keys(entries, changes, [column])
        return prepare_lookup_join(
            like,
            entries.groupBy(column).agg(F.min("id").alias(lookup.reference)),
            [column],
            "id",
        )

    lookup_joins = run_concurrently(
        changes.sparkSession,
        lambda: build_plan_lookup(changes, release.read(outputs.WIDE_PLAN)),
        lambda: build_name_lookup(SERVER_LOOKUP, "server_location"),
        lambda: build_name_lookup(GROUPING_LOOKUP, "group_name"),
    )
    ids = []
    for lookup in WIDE_LOOKUPS:
        fallback_id = (
            F.lit(lookup.default_id(release))
            if release.knows(lookup.table)
            else f"stored.{lookup.reference}"
        )
        ids.append(
            F.coalesce(lookup.reference, fallback_id, F.lit(UNKNOWN_ID)).alias(
                lookup.reference
            )
        )
    return reduce(lambda df, join_fn: join_fn(df), lookup_joins, changes).select(
        "source_ord", "stored.cpnum_2", *ids
    )


def _build_wide_rows(
    accepted: DataFrame, changes: DataFrame, release: Release, run_time: datetime
) -> DataFrame:
    """Build full wide rows for ``changes`` that have lookup ids, resolving the status and parsing the sign-up date."""
    rows = _with_copies(accepted.join(changes, "source_ord"))
    rows = CodeLists(release.read(outputs.CODE)).with_ids(
        rows, ["status"], DEFAULT_STATUS_ID
    )
    rows = rows.withColumn(
        "reg_date",
        F.coalesce(parse_date(F.col("date_entry")), timestamp_literal(run_time)),
    )
    rows = rows.withColumns(
        {"date_created": F.col("reg_date"), "date_updated": F.col("reg_date")}
    )
    return rows.select(WIDE_SUBSCRIPTION.columns)


def _load_latest_rows(
    draft: Draft, clients: DataFrame, continued: bool = False
) -> Load:
    """Quarantine rejected rows in a draft and select each account's latest accepted row from a narrow projection.

    The remaining columns, including long notes, are joined back at the end on ``ord``, which is not skewed,
    so they are shuffled at most once.
    """
    write_rejects = draft.append if continued else draft.replace
    counts = Observation()
    observed = observe_source_counts(
        clients, counts, F.lit(False), violates_any_rule(wide_client_rules())
    )
    write_rejects(
        outputs.WIDE_CLIENT_REJECTS, quarantined_clients(observed, wide_client_rules())
    )

    stored = draft.read(WIDE_SUBSCRIPTION)
    foreign_keys = (lookup.reference for lookup in WIDE_LOOKUPS)
    existing = stored.select(
        "id", F.struct("cpnum_2", "source_ord", *foreign_keys).alias("stored")
    )
    projected = _accepted_clients(clients).select(
        "id", "source_ord", "profile", "server_location", "group_name"
    )
    latest = last_per_key(projected, ["id"], "source_ord")
    is_update = F.col("stored").isNotNull()
    change_counts = None
    if continued:
        is_newer = F.coalesce(
            F.col("source_ord") > F.col("stored.source_ord"), F.lit(True)
        )
        changes = materialize(
            latest.join(
                semi_join_batch(existing, projected, ["id"]), "id", "left"
            ).filter(is_newer)
        )
    else:
        change_counts = Observation()
        changes = materialize(
            observe_change_counts(
                latest.join(existing, "id", "left"), change_counts, is_update
            )
        )
    draft.finish_writing(outputs.WIDE_CLIENT_REJECTS)
    return Load(
        WIDE_SUBSCRIPTION,
        clients,
        stored,
        changes,
        updated=is_update,
        counts=counts,
        change_counts=change_counts,
    )


def upsert_wide_batch(draft: Draft, clients: DataFrame, run_time: datetime) -> None:
    """Upsert an incremental batch of an extract into the wide table and append its rejects to the quarantine.

    A row only overwrites one with a lower ``ord``, so batches may arrive out of order.
    """
    changes = _load_latest_rows(draft, clients, continued=True).changes
    changes = _with_catalog_ids(changes, draft, like=changes, is_batch=True)
    draft.upsert(
        WIDE_SUBSCRIPTION,
        _build_wide_rows(_accepted_clients(clients), changes, draft, run_time),
    )


def add_wide_migration(draft: Draft, source: str, run_time: datetime) -> None:
    """Load the three lookup tables and upsert each account's latest accepted row, keeping the stored ``cpnum_2``."""
    spark = draft.target.spark
    extracts = (LEGACY_PLAN, LEGACY_GROUP, LEGACY_SERVER, LEGACY_CLIENT)
    plans, groups, servers, clients = read_tables(spark, source, *extracts)
    plan_state, grouping_state, server_state = get_lookup_states(draft, *WIDE_LOOKUPS)
    *lookup_loads, load = run_concurrently(
        spark,
        lambda: add_wide_plans(draft, plans, plan_state),
        lambda: add_wide_groupings(draft, groups, grouping_state),
        lambda: add_wide_servers(draft, servers, server_state),
        lambda: replace(
            _load_latest_rows(draft, clients), rows_before=plan_state.wide_rows
        ),
    )
    # Raise any write failure here; otherwise reading its observed counts would block forever.
    draft.finish_writing()
    _, grouping_count, server_count = (
        item.rows_before + item.change_counts.get["inserted"] for item in lookup_loads
    )
    skew_reference = build_skew_reference(
        load.changes, {"group_name": grouping_count, "server_location": server_count}
    )
    rows = _build_wide_rows(
        _accepted_clients(clients),
        _with_catalog_ids(load.changes, draft, skew_reference, is_batch=False),
        draft,
        run_time,
    )
    # A full extract overwrites most rows, so a new table version is cheaper to read than a patch.
    draft.replace(
        WIDE_SUBSCRIPTION,
        anti_join(load.stored, load.changes, ["id"]).unionByName(rows),
    )
    draft.replace(outputs.WIDE_LOAD_SUMMARY, summarize([*lookup_loads, load], run_time))


def migrate_wide(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the wide migration and return the full wide table, without passwords.

    One release holds plans, groupings, servers, the wide table, both quarantine tables and a load summary.
    ``run_time`` is the fallback for unparseable sign-up dates; a rerun with the same value changes no wide rows.
    """
    with Target(spark, target, source).publishing() as draft:
        add_wide_migration(draft, source, run_time)
    return draft.read(WIDE_SUBSCRIPTION).drop("password", "source_ord")


def wide_upsert_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Dry-run the wide upsert, classifying each id as ``insert``, ``update``, ``same`` or ``untouched``.

    For an update, ``changed_columns`` lists the copied columns that would be overwritten.
    """
    mapped_columns = F.struct(*COLUMN_MAPPING)
    accepted = _accepted_clients(read_table(spark, source, LEGACY_CLIENT))
    latest = last_per_key(
        accepted.select("id", "source_ord", *dict.fromkeys(COLUMN_MAPPING.values())),
        ["id"],
        "source_ord",
    )
    incoming = _with_copies(latest).select(
        "id", "source_ord", mapped_columns.alias("new")
    )
    stored = (
        Target(spark, target, source)
        .read(WIDE_SUBSCRIPTION)
        .select("id", mapped_columns.alias("old"))
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.when(
        old.isNotNull() & new.isNotNull(), differing_fields(old, new, COLUMN_MAPPING)
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(F.col("changed_columns").isNotNull(), "update")
        .otherwise("same")
    )
    diff = incoming.join(stored, "id", "full").withColumn(
        "changed_columns", changed_columns
    )
    return diff.select("id", action.alias("action"), "changed_columns", "source_ord")


def add_normalised_rows(draft: Draft, wide: DataFrame, codes: CodeLists) -> None:
    """Add a subscription and its three child rows for each wide row that has no subscription yet.

    The wide model's plan and server ids are not valid in the normalised model. Subscriptions therefore
    get a null server and the default plan, which ``default_plan_repair`` resolves afterwards.
    """
    wide_to_client = {
        old: new for old, new in COLUMN_MAPPING.items() if old != "installation_address"
    }
    rows = anti_join(wide, draft.read(outputs.SUBSCRIPTION), ["id"]).withColumnsRenamed(
        wide_to_client
    )
    rows = rows.withColumn(
        "date", F.date_format(utc_date(F.col("reg_date")), "M/d/yyyy")
    )

    code_columns = ("connection_type", "subscription_mode", "disconnection_mode")
    subscriptions = codes.with_ids(rows, code_columns, DEFAULT_CODE_ID).withColumns(
        {
            "plan_id": F.lit(DEFAULT_PLAN_ID),
            "name": F.col("client_name"),
            "server_name": F.lit(None),
            "registration_date": F.col("date"),
            "activation_date": F.col("date"),
            "release": F.lit(draft.number),
        }
    )
    mobile_alt = F.coalesce(F.col("mobile_alt"), valid_phone_or_null(F.col("cpnum_2")))
    draft.append(outputs.SUBSCRIPTION, subscriptions)
    draft.upsert(outputs.DETAIL, detail_rows(rows).withColumn("mobile_alt", mobile_alt))
    draft.append(
        outputs.PROFILE,
        rows.withColumns({"mode": F.lit(None), "username": F.col("account_name")}),
    )
    draft.append(
        outputs.INSTALLATION, rows.withColumn("address", F.col("installation_address"))
    )


def wide_to_normalised(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Convert the wide table into subscriptions and their child rows; return the joined result.

    This is for sites that have only the wide table, so the four tables start empty. Contact data is
    cleansed during conversion, and ``cpnum_2`` is the fallback for a missing second phone number.
    """
    target_store = Target(spark, target)
    current = Target(spark, target_store.folder, source).latest()
    with target_store.publishing() as draft:
        add_normalised_rows(
            draft,
            current.read(WIDE_SUBSCRIPTION),
            CodeLists(current.read(outputs.CODE)),
        )
    return with_children(draft.read(outputs.SUBSCRIPTION), draft).select(
        *(
            "id",
            "status_id",
            "connection_type_id",
            "subscription_mode_id",
            "disconnection_mode_id",
            "name",
        ),
        *(
            "email",
            "mobile",
            "mobile_alt",
            "facebook_url",
            "address",
            "username",
            "installation_address",
        ),
    )
