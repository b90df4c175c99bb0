"""Streaming client inserts, client upserts and login provisioning. ``ord`` must be unique within a client feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subferry.defaults import RUN_TIME
from subferry.operators.loads import semi_join_batch
from subferry.operators.picking import first_per_key
from subferry.plans.clients import add_clients
from subferry.plans.logins import add_logins, find_missing_logins
from subferry.plans.wide import upsert_wide_batch
from subferry.sources.inputs import LEGACY_CLIENT, TARGET_DETAIL
from subferry.sources.outputs import USER
from subferry.sources.target import Draft, Target
from subferry.streaming.feed import FileStreamSource


def insert_arriving_clients(feed: FileStreamSource, target: Target) -> StreamingQuery:
    """Insert a subscription and its child rows the first time an account appears in the client feed.

    If files arrive in ascending ``ord`` order, the tables and the quarantine match those of a full batch load.
    """
    clients_df = feed.rows(target.spark, LEGACY_CLIENT)
    return feed.publish(
        clients_df, target, "client_insert", partial(add_clients, continued=True)
    )


def upsert_arriving_clients(
    feed: FileStreamSource, target: Target, run_time: datetime = RUN_TIME
) -> StreamingQuery:
    """Upsert the client feed into the wide table, never overwriting a row that has a higher ``ord``.

    Files may arrive in any order. Plans, groupings and servers are resolved against the target's lookup
    tables. If a lookup table is missing, existing rows keep their id for it.
    """
    clients_df = feed.rows(target.spark, LEGACY_CLIENT)
    return feed.publish(
        clients_df, target, "wide_upsert", partial(upsert_wide_batch, run_time=run_time)
    )


def _add_logins_for(draft: Draft, details: DataFrame) -> None:
    users_df = semi_join_batch(
        draft.read(USER), details.select(F.col("id").alias("username")), ["username"]
    )
    # Deduplicate by id, since a redelivered detail record can appear twice in the same batch.
    add_logins(
        draft,
        find_missing_logins(
            first_per_key(details, ["id"], F.struct("email", "mobile")), users_df
        ),
    )


def provision_arriving_details(
    feed: FileStreamSource, target: Target
) -> StreamingQuery:
    """Create a login, a link and a role for each incoming subscriber detail record that has no login yet."""
    details_df = feed.rows(target.spark, TARGET_DETAIL).select("id", "email", "mobile")
    return feed.publish(details_df, target, "login_provisioning", _add_logins_for)
