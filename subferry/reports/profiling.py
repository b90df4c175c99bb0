"""Data profiling of the client extract, for sizing a migration and finding values its parsers would miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.functions.numbers import zero_if_null
from subferry.functions.text import has_non_ascii, shape
from subferry.operators.totals import roll_up
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import read_table

FORMATTED_FIELDS = [
    "date_entry",
    "due_date",
    "contact_number",
    "amount_due",
    "balance",
    "account_number",
]
CONTACT_FIELDS = ["email", "contact_number", "facebook", "address"]

# A HyperLogLog sketch with 2 ** 13 registers has a standard error of about 1%.
DISTINCT_SKETCH_BITS = 13

# A value is frequent if it makes up at least 1 / FREQUENCY_THRESHOLD_DIVISOR of its field's non-null rows.
FREQUENCY_THRESHOLD_DIVISOR = 1000
# Tracking this many values bounds the error of each estimated count to 1/4000 of the field's rows.
MAX_TRACKED_VALUES = 10 * FREQUENCY_THRESHOLD_DIVISOR
# Number of input partitions whose sketches are merged in one task before the final merge.
SKETCHES_PER_MERGE = 256


def client_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, empty, padded, non-ASCII and distinct values in every text column except the password.

    Value counts are computed in a single scan; all metrics are then derived from the distinct values.
    """
    columns = LEGACY_CLIENT.reportable_text_columns
    unpivoted = read_table(spark, source, LEGACY_CLIENT).unpivot(
        [], columns, "column_name", "value"
    )
    all_columns = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(all_columns, allowMissingColumns=True)
    )

    value = F.col("value")
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value.startswith(" ") | value.endswith(" "),
        "non_ascii_count": has_non_ascii(value),
    }
    return value_counts.groupBy("column_name").agg(
        *(
            zero_if_null(F.sum(F.when(condition, F.col("count")))).alias(name)
            for name, condition in conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).cast("bigint").alias("max_length"),
    )


def value_shape_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the format patterns, such as ``9/99/9999``, of dates, phone numbers, amounts and account numbers.

    ``share`` is relative to the field's non-null values, and ``first_ord`` identifies an example row.
    """
    clients = read_table(spark, source, LEGACY_CLIENT)
    values = clients.unpivot("ord", FORMATTED_FIELDS, "field", "value").filter(
        F.col("value").isNotNull()
    )
    shape_counts = values.groupBy("field", shape(F.col("value")).alias("shape")).agg(
        F.count("*").alias("row_count"), F.min("ord").alias("first_ord")
    )
    non_null_counts = clients.agg(
        *(F.count(field).alias(field) for field in FORMATTED_FIELDS)
    )
    field_totals = F.broadcast(
        non_null_counts.unpivot([], FORMATTED_FIELDS, "field", "field_rows")
    )
    share = F.try_divide("row_count", "field_rows").alias("share")
    return shape_counts.join(field_totals, "field").select(
        "field", "shape", "row_count", share, "first_ord"
    )


def approx_distinct_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of accounts, email addresses and phone numbers per server location and overall.

    Only HyperLogLog sketches are shuffled; the overall estimates use the union of the per-location sketches.
    """
    field_by_metric = {
        "accounts": "account_number",
        "emails": "email",
        "contact_numbers": "contact_number",
    }
    # Hash the values first because the sketch skips empty strings, which must be counted here.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.col(field).isNotNull(), F.xxhash64(field)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, field in field_by_metric.items()
    )
    clients = read_table(spark, source, LEGACY_CLIENT)
    return roll_up(
        clients.groupBy("server_location").agg(
            F.count("*").alias("client_rows"), *sketches
        ),
        {"server": ["server_location"]},
        zero_if_null(F.sum("client_rows")).alias("client_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in field_by_metric
        ),
    )


def frequent_contact_values(spark: SparkSession, source: str) -> DataFrame:
    """Find likely placeholders: contact values, even valid ones, in at least 0.1% of a field's non-null rows.

    A frequent-items sketch avoids shuffling the values, nearly all of which are rare. It never
    underestimates, so no frequent value is missed.
    """
    unpivoted = read_table(spark, source, LEGACY_CLIENT).unpivot(
        [], CONTACT_FIELDS, "field", "value"
    )
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    values = unpivoted.filter(F.col("value").isNotNull()).withColumn("lot", merge_group)
    partial_sketches = values.groupBy("field", "lot").agg(
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES})").alias("sketch"),
        F.count("*").alias("lot_rows"),
    )
    field_sketches = partial_sketches.groupBy("field").agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})").alias("sketch"),
        F.sum("lot_rows").alias("field_rows"),
    )
    top_values = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * FREQUENCY_THRESHOLD_DIVISOR})")
    )
    is_frequent = F.col("estimated_rows") * FREQUENCY_THRESHOLD_DIVISOR >= F.col(
        "field_rows"
    )
    return field_sketches.select(
        "field", top_values.alias("value", "estimated_rows"), "field_rows"
    ).filter(is_frequent)
