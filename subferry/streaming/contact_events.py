"""Streaming contact audit: emit an event when an account's email or mobile number becomes invalid or is fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subferry.operators.loads import semi_join_batch
from subferry.operators.ordering import SlicedWindow, previous_row
from subferry.operators.picking import last_per_key
from subferry.plans.accounts import ACCOUNT_KEY, account_rows
from subferry.reports.contacts import NO_EMAILS, NO_PHONE, audit_failure_conditions
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table
from subferry.sources.target import Draft, Target
from subferry.streaming.feed import FileStreamSource

_REPORTS = (NO_EMAILS.name, NO_PHONE.name)

CONTACT_EVENTS = Table("contact_events", "report, ord bigint, account_number, event")
# Audit failure flags for each account's latest row, one per report.
CONTACT_AUDIT_STATE = Table(
    "contact_verdicts",
    f"account_number, ord bigint, {NO_EMAILS.name} boolean, {NO_PHONE.name} boolean",
    key=("account_number",),
    sorted_by=("account_number",),
)


def add_contact_events(draft: Draft, verdicts: DataFrame) -> None:
    """Append an event for each audit result that differs from the account's previous one, stored or in the batch."""
    batch_df = materialize(verdicts).withColumn("is_new", F.lit(True))
    state_df = semi_join_batch(
        draft.read(CONTACT_AUDIT_STATE), batch_df, ACCOUNT_KEY
    ).withColumn("is_new", F.lit(False))
    draft.upsert(CONTACT_AUDIT_STATE, last_per_key(batch_df, ACCOUNT_KEY))

    window = SlicedWindow(batch_df, ACCOUNT_KEY, ["is_new", "ord"])
    lagged_df = window.with_columns(
        state_df.unionByName(batch_df), before=previous_row(*_REPORTS)
    ).filter("is_new")
    transitions = []
    for report in _REPORTS:
        is_invalid = F.col(report)
        was_invalid = F.coalesce(F.col("before")[report], F.lit(False))
        event = F.when(is_invalid & ~was_invalid, "opened").when(
            was_invalid & ~is_invalid, "resolved"
        )
        transitions.append(
            F.struct(F.lit(report).alias("report"), event.alias("event"))
        )
    events_df = lagged_df.select(
        "ord", *ACCOUNT_KEY, F.inline(F.array(*transitions))
    ).filter(F.col("event").isNotNull())
    draft.append(CONTACT_EVENTS, events_df)


def audit_arriving_contacts(feed: FileStreamSource, target: Target) -> StreamingQuery:
    """Record when an account enters an audit report (``opened``) and when it leaves it (``resolved``).

    Files must arrive in ascending ``ord`` order. An account's initial state is treated as valid.
    """
    failure_flags = (
        condition.alias(report)
        for report, condition in audit_failure_conditions().items()
    )
    audit_df = account_rows(feed.rows(target.spark, LEGACY_CLIENT)).select(
        *ACCOUNT_KEY, "ord", *failure_flags
    )
    return feed.publish(audit_df, target, "contact_audit", add_contact_events)
