"""Track bills with no receipt within the payment term.

Time is bucketed into periods the length of the payment term. A bill is paid if and only if the last
receipt in its period is at or after the bill, or the first receipt in the next period is at or before
its deadline. Two timestamps per account and period therefore summarize any number of receipts, and
each bill joins to a single row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subferry.defaults import RUN_TIME
from subferry.functions.dates import timestamp_literal
from subferry.operators.joins import SaltedJoin
from subferry.operators.loads import prune_by_batch_keys, semi_join_batch
from subferry.plans.accounts import ACCOUNT_KEY, account_rows
from subferry.plans.bills import dated_bills_and_receipts, is_bill, deduplicate_by_ord
from subferry.sources.inputs import LEGACY_PRINT
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table
from subferry.sources.target import Draft, Target
from subferry.streaming.feed import FileStreamSource

PAYMENT_TERM_HOURS = 720
_TERM_MICROS = PAYMENT_TERM_HOURS * 3600 * 10**6

_ACCOUNT_PERIOD_KEY = [*ACCOUNT_KEY, "period"]

# One row per account, period and micro-batch with receipts.
RECEIPT_PERIODS = Table(
    "receipt_periods",
    "account_number, period bigint, first_at timestamp, last_at timestamp",
    sorted_by=("period", *ACCOUNT_KEY),
)
# Every bill ever listed as unpaid. ``withdrawn`` is set once a matching receipt arrives.
LISTED_BILLS = Table(
    "listed_bills",
    "ord bigint, account_number, printed_at timestamp, deadline timestamp, period bigint, withdrawn boolean",
    key=("period", *ACCOUNT_KEY, "ord"),
    sorted_by=("period", *ACCOUNT_KEY),
)


def _period_start() -> Column:
    """Return the start of the period containing ``printed_at``, in epoch microseconds."""
    micros = F.unix_micros("printed_at")
    return (micros - F.pmod(micros, F.lit(_TERM_MICROS))).alias("period")


def _receipt_bounds(periods_df: DataFrame) -> DataFrame:
    """Return each period's ``last_at`` and the next period's ``first_at``, per account."""
    null_timestamp = F.lit(None).cast("timestamp")
    current = F.struct("period", null_timestamp.alias("first_at"), "last_at")
    previous = F.struct(
        (F.col("period") - _TERM_MICROS).alias("period"),
        "first_at",
        null_timestamp.alias("last_at"),
    )
    bounds_df = periods_df.select(*ACCOUNT_KEY, F.inline(F.array(current, previous)))
    return bounds_df.groupBy(*_ACCOUNT_PERIOD_KEY).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _with_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    """Return the account and period keys of ``df``, plus the same keys shifted by ``offset`` periods."""
    periods = F.array("period", F.col("period") + offset * _TERM_MICROS)
    return df.select(*ACCOUNT_KEY, F.explode(periods).alias("period"))


def _bills_to_evaluate(arrived: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Return the micro-batch's bills, plus the listed bills that its receipts could match."""
    receipt_keys_df = _with_adjacent_period(
        arrived.filter(~is_bill()).select(*ACCOUNT_KEY, _period_start()), -1
    )
    pruned_df = prune_by_batch_keys(listed_df, receipt_keys_df, _ACCOUNT_PERIOD_KEY)
    recheck_df = SaltedJoin(receipt_keys_df, _ACCOUNT_PERIOD_KEY).join(
        pruned_df, receipt_keys_df.distinct(), "ord", "left_semi"
    )
    bill_columns = ["ord", *ACCOUNT_KEY, "printed_at", _period_start()]
    new_bills_df = deduplicate_by_ord(arrived.filter(is_bill())).select(
        *bill_columns, F.lit(False).alias("is_listed")
    )
    return new_bills_df.union(recheck_df.select(*bill_columns, F.lit(True)))


def add_unanswered_bills(draft: Draft, arrived: DataFrame) -> None:
    """Upsert the micro-batch's unpaid bills, and mark listed bills matched by its receipts as withdrawn."""
    receipt_aggs = F.min("printed_at").alias("first_at"), F.max("printed_at").alias(
        "last_at"
    )
    draft.append(
        RECEIPT_PERIODS,
        arrived.filter(~is_bill())
        .groupBy(*ACCOUNT_KEY, _period_start())
        .agg(*receipt_aggs),
    )

    candidates_df = materialize(
        _bills_to_evaluate(
            arrived, draft.read(LISTED_BILLS).filter(~F.col("withdrawn"))
        )
    )
    bounds_df = _receipt_bounds(
        semi_join_batch(
            draft.read(RECEIPT_PERIODS),
            _with_adjacent_period(candidates_df, 1),
            _ACCOUNT_PERIOD_KEY,
        )
    )
    deadline = F.timestamp_micros(F.unix_micros("printed_at") + _TERM_MICROS)
    is_paid = (F.col("last_at") >= F.col("printed_at")) | (
        F.col("first_at") <= deadline
    )
    evaluated_df = SaltedJoin(candidates_df, _ACCOUNT_PERIOD_KEY).join(
        candidates_df, bounds_df, "ord"
    )
    evaluated_df = evaluated_df.withColumns(
        {"deadline": deadline, "withdrawn": F.coalesce(is_paid, F.lit(False))}
    )
    changes_df = evaluated_df.filter(F.col("withdrawn") == F.col("is_listed")).select(
        LISTED_BILLS.columns
    )
    draft.upsert(LISTED_BILLS, changes_df)


def track_arriving_bills(feed: FileStreamSource, target: Target) -> StreamingQuery:
    """Start a streaming query that tracks bills with no receipt on their account within the payment term.

    Amounts are ignored, and one receipt may match several bills. A receipt counts whether it arrives
    before its bill or long after. Read the results with ``unpaid_bills``.
    """
    dated_df = dated_bills_and_receipts(
        account_rows(feed.rows(target.spark, LEGACY_PRINT))
    )
    documents_df = dated_df.select("ord", *ACCOUNT_KEY, "doc_type", "printed_at")
    return feed.publish(documents_df, target, "unpaid_bills", add_unanswered_bills)


def unpaid_bills(
    spark: SparkSession, target: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the tracked bills that are still unpaid and due at or before ``run_time``."""
    is_overdue = ~F.col("withdrawn") & (
        F.col("deadline") <= timestamp_literal(run_time)
    )
    return (
        Target(spark, target)
        .read(LISTED_BILLS)
        .filter(is_overdue)
        .drop("period", "withdrawn")
    )
