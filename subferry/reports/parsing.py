"""Row-level reports on how free-text fields are parsed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.defaults import RUN_TIME
from subferry.functions.dates import detect_date_format, timestamp_literal, parse_date
from subferry.functions.numbers import rate_limit
from subferry.functions.text import (
    CAPITAL_ENYE,
    REPLACEMENT_CHARACTER,
    has_enye,
    has_non_ascii,
    repair_enye,
)
from subferry.plans.catalog import parse_plans
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_PLAN
from subferry.sources.tables import read_table


def plan_field_parse(spark: SparkSession, source: str) -> DataFrame:
    """Return the speed, unit, rate limits and price in cents parsed from each legacy plan row.

    An unparseable speed or rate limit becomes 0, an unparseable price becomes null, and nulls are preserved.
    """
    rate_limits = (rate_limit(F.col(name)).alias(name) for name in ("tx", "rx"))
    plans = parse_plans(read_table(spark, source, LEGACY_PLAN))
    return plans.select(
        "ord", "speed", "unit", *rate_limits, F.col("price").alias("price_cents")
    )


def entry_date_parse(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the parsed sign-up date and detected format for each client row.

    Values in none of the four formats default to ``run_time`` with ``parsed_as`` ``fallback``; nulls are ``missing``.
    """
    raw_date = F.col("date_entry")
    parsed_date = F.col("day")
    parsed_as = (
        F.when(raw_date.isNull(), "missing")
        .when(parsed_date.isNull(), "fallback")
        .otherwise(detect_date_format(raw_date))
    )
    entry_at = F.when(
        raw_date.isNotNull(), F.coalesce(parsed_date, timestamp_literal(run_time))
    )
    parsed = read_table(spark, source, LEGACY_CLIENT).withColumn(
        "day", parse_date(raw_date)
    )
    return parsed.select(
        "ord", raw_date, parsed_as.alias("parsed_as"), entry_at.alias("entry_at")
    )


def name_encoding_repair(spark: SparkSession, source: str) -> DataFrame:
    """Repair mis-encoded and decomposed enye (n with tilde) characters in non-ASCII client names.

    ``missed`` marks names with a lowercase or uppercase enye that the import log's flag does not detect.
    ``damaged`` marks names with an unrecoverable character.
    """
    name = F.col("client_name")
    repaired = F.col("repaired_name")
    non_ascii_rows = read_table(spark, source, LEGACY_CLIENT).filter(
        has_non_ascii(name)
    )
    return non_ascii_rows.select(
        "ord", name, repair_enye(name).alias("repaired_name")
    ).withColumns(
        {
            "with_enye": has_enye(name),
            "missed": ~has_enye(name)
            & (has_enye(repaired) | repaired.contains(CAPITAL_ENYE)),
            "damaged": name.contains(REPLACEMENT_CHARACTER),
        }
    )
