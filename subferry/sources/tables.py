"""Table definitions and helpers for reading and writing Parquet source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from subferry.functions.dates import parse_instant
from subferry.session import run_concurrently

_TYPES = {
    "": StringType(),
    "string": StringType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its table schema."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``layout`` is a comma-separated list of columns whose types default to string. ``key`` is the
    upsert key. ``baseline`` is the input table that supplies this table's rows until a job first
    writes to it. An ``optional`` baseline may be absent from the source folder.
    ``sorted_by`` sets the file sort order to the lookup columns used by streaming jobs.
    """

    name: str
    layout: str
    key: tuple[str, ...] = ()
    baseline: Table | None = None
    optional: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The Spark schema, with all columns nullable."""
        column_defs = (
            column.strip().partition(" ") for column in self.layout.split(",")
        )
        return StructType(
            [StructField(name, _TYPES[type_name]) for name, _, type_name in column_defs]
        )

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.names

    @property
    def reportable_text_columns(self) -> list[str]:
        """The string columns allowed in reports, excluding ``password``."""
        return [
            field.name
            for field in self.schema
            if field.dataType == StringType() and field.name != "password"
        ]

    def path_in(self, folder: str) -> str:
        """Return the table's path within a source folder."""
        return f"{folder}/{self.name}.parquet"

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any declared column is missing."""
        missing = set(self.columns) - set(actual_columns)
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(sorted(missing))}"
            )

    def converted_from_text(self) -> dict[str, Column]:
        """Return expressions that parse each non-string column from text. Invalid values become null."""
        return {
            field.name: (
                parse_instant(F.col(field.name))
                if field.dataType == TimestampType()
                else F.col(field.name).try_cast(field.dataType)
            )
            for field in self.schema
            if field.dataType != StringType()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the declared schema, filling missing columns with null."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_names.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema, failing fast if the table or any column is missing.

    The Parquet reader would otherwise fill missing columns with nulls, which would be migrated as real data.
    """
    path = table.path_in(folder)
    table.require_columns(spark.read.parquet(path).columns)
    return spark.read.schema(table.schema).parquet(path)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables concurrently, so a job fails on missing input before processing starts."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, table) for table in tables)
    )


def write_source_tables(
    spark: SparkSession, folder: str, table_dfs: Mapping[Table, DataFrame]
) -> None:
    """Write tables to a source folder. The tables must not already exist."""
    writes = (
        partial(table.conform(df).write.parquet, table.path_in(folder))
        for table, df in table_dfs.items()
    )
    run_concurrently(spark, *writes)
