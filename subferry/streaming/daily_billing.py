"""Aggregate the print feed into daily billing totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subferry.functions.dates import utc_date
from subferry.functions.numbers import money_cents, zero_if_null
from subferry.operators.loads import anti_join, prune_by_batch_keys
from subferry.plans.bills import PRINT_CONTENT, dated_bills_and_receipts
from subferry.sources.inputs import LEGACY_PRINT
from subferry.sources.scratch import materialize
from subferry.sources.tables import Table
from subferry.sources.target import Draft, Release, Target
from subferry.streaming.feed import FileStreamSource

DAILY_BILLING = Table(
    "daily_billing",
    "print_date date, doc_type, documents bigint, unreadable bigint, total_cents bigint",
)
# Sorting by ``content_hash`` enables data skipping within a day for small batches.
COUNTED_DOCUMENTS = Table(
    "counted_documents",
    "account_number, account_name, doc_type, amount_due, printed_at timestamp, print_date date, content_hash bigint",
    sorted_by=("print_date", "content_hash"),
)


def _with_sort_columns(documents_df: DataFrame) -> DataFrame:
    """Select the document content columns and add the sort columns of ``COUNTED_DOCUMENTS``."""
    sort_columns = {
        "print_date": utc_date(F.col("printed_at")),
        "content_hash": F.xxhash64(*PRINT_CONTENT),
    }
    return documents_df.select(*PRINT_CONTENT).withColumns(sort_columns)


def _find_uncounted_documents(arrived: DataFrame, release: Release) -> DataFrame:
    """Deduplicate the batch and drop documents already counted, reading state only for the batch's dates."""
    counted_df = release.read(COUNTED_DOCUMENTS)
    if release.knows(COUNTED_DOCUMENTS):
        counted_df = prune_by_batch_keys(
            counted_df, arrived, COUNTED_DOCUMENTS.sorted_by, hashes=["content_hash"]
        )
    # Struct equality is null-safe. printed_at is never null, and sorting on it first avoids most string comparisons.
    text_struct = F.struct(
        *(name for name in PRINT_CONTENT if name != "printed_at")
    ).alias("texts")
    deduplicated_df = (
        arrived.select(*PRINT_CONTENT).distinct().select("printed_at", text_struct)
    )
    uncounted_df = anti_join(
        deduplicated_df,
        counted_df.select("printed_at", text_struct),
        deduplicated_df.columns,
    )
    return _with_sort_columns(uncounted_df.select("printed_at", "texts.*"))


def add_daily_totals(draft: Draft, arrived: DataFrame) -> None:
    """Update the daily totals with documents that have not been counted yet."""
    uncounted_df = materialize(_find_uncounted_documents(arrived, draft))
    draft.append(COUNTED_DOCUMENTS, uncounted_df)
    cents = F.col("cents")
    increments_df = uncounted_df.withColumn(
        "cents", money_cents(F.col("amount_due"))
    ).select(
        "print_date",
        "doc_type",
        F.lit(1),
        cents.isNull().cast("int"),
        zero_if_null(cents),
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("documents", "unreadable", "total_cents")
    )
    totals_df = (
        draft.read(DAILY_BILLING)
        .union(increments_df)
        .groupBy("print_date", "doc_type")
        .agg(*sum_exprs)
    )
    draft.replace(DAILY_BILLING, totals_df)


def total_arriving_documents(feed: FileStreamSource, target: Target) -> StreamingQuery:
    """Maintain bill and receipt counts and totals per UTC day, deduplicating redeliveries and reprints.

    Files may arrive in any order. Late documents count toward their print date, with no lateness limit.
    """
    documents_df = dated_bills_and_receipts(feed.rows(target.spark, LEGACY_PRINT))
    return feed.publish(
        _with_sort_columns(documents_df), target, "daily_billing", add_daily_totals
    )
