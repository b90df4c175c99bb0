"""Data quality metrics for the client feed over seven-day sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subferry.functions.contacts import is_valid_email
from subferry.functions.dates import utc_date
from subferry.operators.rejects import violates_any_rule
from subferry.plans.screening import client_rules
from subferry.session import changed_settings
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import Table
from subferry.sources.target import Target
from subferry.streaming.feed import FileStreamSource

WINDOW_DAYS = 7
# Every state partition is checkpointed on each batch, and a few thousand daily rows need only a few partitions.
STATE_PARTITIONS = 4

LOAD_WINDOWS = Table(
    "load_windows",
    "window_start date, client_rows bigint, rejected bigint, invalid_emails bigint",
)


def daily_counts(clients_df: DataFrame) -> DataFrame:
    """Count total rows, rejected rows and accepted rows with an invalid email, by UTC date of ``saved_at``."""
    is_rejected = violates_any_rule(client_rules())
    return (
        clients_df.filter(F.col("saved_at").isNotNull())
        .groupBy(utc_date(F.col("saved_at")).alias("day"))
        .agg(
            F.count("*").alias("client_rows"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(~is_rejected & ~is_valid_email(F.col("email"))).alias(
                "invalid_emails"
            ),
        )
    )


def sliding_windows(daily_df: DataFrame) -> DataFrame:
    """Sum daily counts over sliding windows of ``WINDOW_DAYS`` days."""
    window_starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
    sum_exprs = (F.sum(name).alias(name) for name in LOAD_WINDOWS.columns[1:])
    return (
        daily_df.withColumn("window_start", window_starts)
        .groupBy("window_start")
        .agg(*sum_exprs)
    )


def monitor_arriving_clients(feed: FileStreamSource, target: Target) -> StreamingQuery:
    """Maintain counts of rows, rejects and invalid emails for seven-day windows starting at each UTC midnight.

    The state holds one row per calendar day, so no watermark is needed and late rows are always counted.
    Each release overwrites all windows, which makes batch replays idempotent.
    """

    def publish_windows(batch_df: DataFrame, _batch_id: int) -> None:
        target.store(LOAD_WINDOWS, sliding_windows(batch_df))

    daily_df = daily_counts(feed.rows(target.spark, LEGACY_CLIENT))
    # A streaming query captures its configuration at start, so a temporary override is enough.
    with changed_settings(
        target.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return feed.start(
            daily_df.writeStream.outputMode("complete").foreachBatch(publish_windows),
            target,
            "load_monitor",
        )
