"""End-to-end migration of servers, plans and clients to the normalised model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import RUN_TIME
from subferry.plans.catalog import (
    add_plans,
    add_servers,
    inserted_by,
    build_plan_load,
    build_server_load,
)
from subferry.plans.clients import (
    add_children,
    add_import_log,
    add_subscriptions,
    build_client_load,
    with_children,
    with_matched_plans,
)
from subferry.plans.lookups import CodeLists, with_plan
from subferry.plans.summary import summarize
from subferry.session import run_concurrently
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PLAN, LEGACY_SERVER
from subferry.sources.outputs import CODE, LOAD_SUMMARY, PLAN, SERVER, SUBSCRIPTION
from subferry.sources.tables import read_tables
from subferry.sources.target import Release, Target


def migrated_subscribers(release: Release) -> DataFrame:
    """Return one row per subscription inserted by a release, with its plan and the main child table columns."""
    subscriptions = release.read(SUBSCRIPTION).filter(inserted_by(release))
    return with_children(with_plan(subscriptions, release.read(PLAN)), release).select(
        *(
            "id",
            "status_id",
            "plan_id",
            "connection_type_id",
            "subscription_mode_id",
            "disconnection_mode_id",
        ),
        *("name", "server_name", "registration_date", "plan_name", "plan_price"),
        *(
            "email",
            "mobile",
            "mobile_alt",
            "username",
            F.col("installation_address").alias("address"),
        ),
    )


def migrate_subscribers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    servers: Sequence[str] = (),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Migrate servers, plans and clients in one run, and return the inserted subscriptions.

    Publishes a single release with servers, plans, subscriptions, their three child tables, the import log,
    both quarantine tables and a load summary timestamped with ``run_time``. Profiles are matched against
    existing and new plans. ``servers`` filters clients by location. Reruns do not duplicate plans,
    subscriptions or child rows.
    """
    legacy_servers, legacy_plans, clients = read_tables(
        spark, source, LEGACY_SERVER, LEGACY_PLAN, LEGACY_CLIENT
    )
    with Target(spark, target, source).publishing() as draft:
        add_import_log(draft, clients, servers)
        *loads, client_load, codes = run_concurrently(
            spark,
            lambda: add_servers(draft, legacy_servers),
            lambda: add_plans(draft, legacy_plans),
            lambda: add_children(draft, clients, servers),
            lambda: CodeLists(draft.read(CODE)),
        )
        loads.append(add_subscriptions(draft, client_load, codes))
        draft.replace(LOAD_SUMMARY, summarize(loads, run_time))
    return migrated_subscribers(draft)


def migration_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Dry-run ``migrate_subscribers``, counting the rows it would read, reject, insert and skip per table.

    ``default_plans`` counts new subscriptions whose profile matches no existing or new plan.
    """
    legacy_servers, legacy_plans, legacy_clients = read_tables(
        spark, source, LEGACY_SERVER, LEGACY_PLAN, LEGACY_CLIENT
    )
    release = Target(spark, target, source).latest()
    plan_load = build_plan_load(legacy_plans, release.read(PLAN))
    client_load = build_client_load(
        legacy_clients, release.read(SUBSCRIPTION), columns=("ord", "profile")
    )
    all_plans = plan_load.stored.select("id", "name").union(
        plan_load.changes.select("id", "name")
    )
    loads = [
        build_server_load(legacy_servers, release.read(SERVER)),
        plan_load,
        with_matched_plans(client_load, all_plans),
    ]
    return summarize(loads, RUN_TIME).drop("filtered", "updated", "run_time")
