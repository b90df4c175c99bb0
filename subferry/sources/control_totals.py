"""Control totals for reconciling landed tables with their source system."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.sources.tables import Table, read_tables


def _column_totals(column: str) -> Column:
    return F.expr(f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if(`{column}` IS NULL) AS null_count,
            count_if(`{column}` = '') AS empty_count,
            coalesce(sum(length(`{column}`)), 0) AS total_length)""")


def _table_totals(rows: DataFrame, table: Table) -> DataFrame:
    totals_df = rows.agg(
        F.array(*map(_column_totals, table.reportable_text_columns)).alias("totals")
    )
    return totals_df.select(F.lit(table.name).alias("table_name"), F.inline("totals"))


def compute_control_totals(
    spark: SparkSession, source_dir: str, tables: Iterable[Table]
) -> DataFrame:
    """Return row, null, empty string and code point counts for each string column except the password."""
    reportable_tables = [table for table in tables if table.reportable_text_columns]
    return reduce(
        DataFrame.union,
        map(
            _table_totals,
            read_tables(spark, source_dir, *reportable_tables),
            reportable_tables,
        ),
    )
