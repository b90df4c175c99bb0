"""Repair and backfill jobs for existing rows, which the insert-only migration never updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.contacts import is_valid_email, is_valid_mobile, phone_number_at
from subferry.functions.text import is_non_empty
from subferry.operators.joins import lookup_join
from subferry.operators.picking import last_non_null_per_key, last_per_key
from subferry.operators.rejects import accepted_rows
from subferry.plans.catalog import add_plans
from subferry.plans.lookups import with_plan_id
from subferry.plans.screening import client_rules
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PLAN
from subferry.sources.outputs import DETAIL, PLAN, SUBSCRIPTION
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table, read_table, read_tables
from subferry.sources.target import Target

# Audit tables for the latest run of each repair, published together with its changes.
PLAN_REPAIRS = Table(
    "plan_repairs", "id, old_plan_id bigint, profile, plan_id bigint, repaired boolean"
)
DETAIL_BACKFILLS = Table(
    "detail_backfills", "id, email_filled boolean, mobile_filled boolean"
)
SYNCED_FIELDS_LOG = Table(
    "caught_up_fields", "id, field, stored_text, legacy_text, outcome"
)

# Subscription columns synced with later legacy edits, mapped to their source client columns.
FIELDS_TO_SYNC = {"name": "client_name", "server_name": "server_location"}


def _key_by_subscription_id(clients: DataFrame) -> DataFrame:
    return clients.filter(F.col("account_number").isNotNull()).withColumnRenamed(
        "account_number", "id"
    )


def find_subscriptions_without_plan(
    subscriptions: DataFrame, plans: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return subscriptions whose ``old_plan_id`` matches no plan, with the ``profile`` of their latest legacy row."""
    plan_ids = plans.select(F.col("id").alias("plan_id"))
    orphaned = lookup_join(subscriptions, plan_ids, ["plan_id"], "id", "left_anti")
    profiles = last_per_key(
        _key_by_subscription_id(clients).select("id", "ord", "profile"), ["id"]
    )
    return orphaned.withColumnRenamed("plan_id", "old_plan_id").join(
        profiles.select("id", "profile"), "id", "left"
    )


def default_plan_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new plans, then retry the plan lookup for subscriptions with a dangling plan id.

    The lookup uses the profile from the account's latest legacy row. Returns one row per affected subscription;
    those that remain unmatched keep their old plan id. Plans and subscriptions are published atomically.
    """
    clients, plans = read_tables(spark, source, LEGACY_CLIENT, LEGACY_PLAN)
    with Target(spark, target, source).publishing() as draft:
        orphaned = find_subscriptions_without_plan(
            draft.read(SUBSCRIPTION), draft.read(PLAN), clients
        )
        add_plans(draft, plans)
        matched = with_plan_id(materialize(orphaned), draft.read(PLAN))
        is_repaired = F.col("plan_id").isNotNull()
        draft.upsert(SUBSCRIPTION, matched.filter(is_repaired))
        audit_columns = {
            "plan_id": F.coalesce("plan_id", "old_plan_id"),
            "repaired": is_repaired,
        }
        draft.replace(PLAN_REPAIRS, matched.withColumns(audit_columns))
    return draft.read(PLAN_REPAIRS)


def backfill_details(details: DataFrame, clients: DataFrame) -> DataFrame:
    """Backfill e-mail addresses and mobile numbers from legacy rows and return only the changed details."""
    first_phone = phone_number_at(F.col("contact_number"), 1)
    legacy_contacts = last_non_null_per_key(
        _key_by_subscription_id(clients),
        ["id"],
        found_email=F.when(is_valid_email(F.col("email")), F.col("email")),
        found_mobile=F.when(is_valid_mobile(first_phone), first_phone),
    )
    lacks_email = ~is_valid_email(F.col("email"))
    lacks_mobile = ~is_non_empty(F.col("mobile"))
    backfill_flags = {
        "email_filled": lacks_email & F.col("found_email").isNotNull(),
        "mobile_filled": lacks_mobile & F.col("found_mobile").isNotNull(),
    }

    def backfill_field(field: str) -> Column:
        return F.when(F.col(f"{field}_filled"), F.col(f"found_{field}")).otherwise(
            F.col(field)
        )

    return (
        details.filter(lacks_email | lacks_mobile)
        .join(legacy_contacts, "id")
        .withColumns(backfill_flags)
        .filter(F.col("email_filled") | F.col("mobile_filled"))
        .withColumns(
            {"email": backfill_field("email"), "mobile": backfill_field("mobile")}
        )
        .select(*DETAIL.columns, *backfill_flags)
    )


def detail_contact_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill missing e-mail addresses and mobile numbers with each account's latest valid legacy values.

    Returns every detail row, with a flag for each field that changed. The backfill is idempotent.
    """
    with Target(spark, target, source).publishing() as draft:
        changes = materialize(
            backfill_details(
                draft.read(DETAIL), read_table(spark, source, LEGACY_CLIENT)
            )
        )
        draft.upsert(DETAIL, changes)
        draft.replace(DETAIL_BACKFILLS, changes)
    details = draft.read(DETAIL).select("id", "email", "mobile")
    return details.join(draft.read(DETAIL_BACKFILLS), "id", "left").fillna(False)


def find_stale_fields(subscriptions: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each synced field that differs from its latest non-blank legacy value, with an ``outcome``."""
    accepted = _key_by_subscription_id(accepted_rows(clients, client_rules()))
    renamed = accepted.select(
        "id",
        "ord",
        *(F.col(column).alias(field) for field, column in FIELDS_TO_SYNC.items()),
    )
    stored = subscriptions.select(
        "id", *(F.col(field).alias(f"stored_{field}") for field in FIELDS_TO_SYNC)
    )
    history = lookup_join(renamed, stored, ["id"], "ord", "inner")

    def compare_field(field: str) -> Column:
        legacy_text = F.col(field)
        stored_text = F.col(f"stored_{field}")
        is_outdated = F.bool_or(legacy_text.eqNullSafe(stored_text)) | ~is_non_empty(
            F.trim(stored_text)
        )
        return F.struct(
            F.lit(field).alias("field"),
            stored_text.alias("stored_text"),
            F.max_by(
                legacy_text, F.when(is_non_empty(F.trim(legacy_text)), F.col("ord"))
            ).alias("legacy_text"),
            F.when(is_outdated, "updated").otherwise("conflict").alias("outcome"),
        )

    accounts = history.groupBy(*stored.columns).agg(
        F.array(*map(compare_field, FIELDS_TO_SYNC)).alias("fields")
    )
    fields = accounts.select("id", F.inline("fields")).filter(
        F.col("legacy_text").isNotNull()
    )
    return fields.filter(~F.col("legacy_text").eqNullSafe(F.col("stored_text")))


def subscription_catch_up(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync later legacy name and server changes to existing subscriptions, which a migration rerun does not do.

    A stored value that is blank or matches an earlier legacy value is ``updated`` to the latest non-blank one.
    Any other value was entered in the new system, so it is kept and flagged as a ``conflict`` for manual review.
    """
    with Target(spark, target, source).publishing() as draft:
        subscriptions = draft.read(SUBSCRIPTION)
        draft.replace(
            SYNCED_FIELDS_LOG,
            find_stale_fields(subscriptions, read_table(spark, source, LEGACY_CLIENT)),
        )
        updates = draft.read(SYNCED_FIELDS_LOG).filter(F.col("outcome") == "updated")
        values_by_field = F.map_from_entries(
            F.collect_list(F.struct("field", "legacy_text"))
        )
        changed = subscriptions.join(
            updates.groupBy("id").agg(values_by_field.alias("texts")), "id"
        )
        new_values = {
            field: F.coalesce(F.try_element_at("texts", F.lit(field)), field)
            for field in FIELDS_TO_SYNC
        }
        draft.upsert(SUBSCRIPTION, changed.withColumns(new_values))
    return draft.read(SYNCED_FIELDS_LOG)
