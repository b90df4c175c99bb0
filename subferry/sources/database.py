"""Connections, table creation and parallel reads for a relational database accessed through DB-API.

The SQL is portable between PostgreSQL and SQLite, except for sampling, table existence checks and
auto-generated id columns.
"""

import importlib
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_QUERY = 100_000
_ROWS_PER_BATCH = 5_000
# Sampling several values per range keeps the ranges similar in size.
_SAMPLES_PER_QUERY = 16

_SQL_TYPES = {
    "string": "TEXT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """Connection settings: the name of a DB-API ``module`` installed on the executors and its ``connect`` arguments.

    ``connections`` limits the concurrent connections used to read or write a table. ``names`` maps this
    library's table and ``table.column`` names to the database's names where they differ.
    """

    module: str
    address: str = field(repr=False)
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    connections: int = 16
    names: Mapping[str, str] = field(default_factory=dict)

    def connect(self):
        """Open a connection, wrapped in a context manager that closes it on exit."""
        return closing(
            importlib.import_module(self.module).connect(self.address, **self.options)
        )

    def values(self, query: str) -> list:
        """Run a single-column query and return its values. Intended for small result sets."""
        with self.connect() as connection:
            cursor = connection.cursor()
            cursor.execute(query)
            return [value for (value,) in cursor.fetchall()]

    def table(self, name: str) -> str:
        """Return the quoted database identifier for a table."""
        return _quote_identifier(self.names.get(name, name))

    def columns(self, table: str, names: Iterable[str], prefix: str = "") -> str:
        """Return the quoted, comma-separated database identifiers for the given columns."""
        return ", ".join(
            prefix + _quote_identifier(self.names.get(f"{table}.{name}", name))
            for name in names
        )

    @property
    def placeholder(self) -> str:
        """The bind parameter placeholder used by the DB-API module."""
        return (
            "?" if importlib.import_module(self.module).paramstyle == "qmark" else "%s"
        )

    @property
    def is_sqlite(self) -> bool:
        """Whether statements must use the SQLite dialect rather than standard SQL."""
        return self.module == "sqlite3"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table definition, where ``types`` maps column names to Spark types.

    Rows that conflict on ``key`` are skipped, or upserted if ``overwrites`` is set. ``is_list`` marks a lookup
    table with an unenforced, nullable natural key. ``parent`` names the table whose ``id`` the first key column
    references. With ``assigns_ids``, the database generates ids for rows inserted without one.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    overwrites: bool = False
    is_list: bool = False
    parent: str | None = None
    assigns_ids: bool = False


def _create_statement(database: Database, table: DatabaseTable) -> str:
    format_columns = partial(database.columns, table.name)
    sql_types = {
        name: _SQL_TYPES[spark_type] for name, spark_type in table.types.items()
    }
    if table.assigns_ids:
        identity_type = "BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        sql_types["id"] = (
            "INTEGER PRIMARY KEY AUTOINCREMENT" if database.is_sqlite else identity_type
        )
    elif "id" in sql_types:
        sql_types["id"] += " UNIQUE"
    definitions = [
        f"{format_columns([name])} {sql_type}" for name, sql_type in sql_types.items()
    ]
    if not table.is_list and table.key != ("id",):
        definitions.append(f"UNIQUE ({format_columns(table.key)})")
    if table.parent:
        parent_ref = (
            f"{database.table(table.parent)} ({database.columns(table.parent, ['id'])})"
        )
        definitions.append(
            f"FOREIGN KEY ({format_columns(table.key[:1])}) REFERENCES {parent_ref}"
        )
    return f"CREATE TABLE IF NOT EXISTS {database.table(table.name)} ({', '.join(definitions)})"


def _index_statement(database: Database, table: DatabaseTable) -> str:
    index_name = _quote_identifier(
        f"{database.names.get(table.name, table.name)}_natural_key"
    )
    key_columns = database.columns(table.name, table.key)
    return f"CREATE INDEX IF NOT EXISTS {index_name} ON {database.table(table.name)} ({key_columns})"


def _table_exists(database: Database, cursor, table: DatabaseTable) -> bool:
    name = database.table(table.name)
    if database.is_sqlite:
        cursor.execute(f"PRAGMA table_info({name})")
    else:
        cursor.execute(
            f"SELECT 1 WHERE to_regclass({database.placeholder}) IS NOT NULL", [name]
        )
    return bool(cursor.fetchall())


def create_tables(database: Database, tables: Iterable[DatabaseTable]) -> None:
    """Create any missing tables in the given order, leaving existing tables unchanged.

    New lookup tables are indexed on their natural key, since every incoming row is matched on it.
    """
    with database.connect() as connection:
        cursor = connection.cursor()
        missing_tables = [
            table for table in tables if not _table_exists(database, cursor, table)
        ]
        if missing_tables and database.is_sqlite:
            # sqlite3 opens no transaction for DDL, and a lookup table and its index must be created atomically.
            cursor.execute("BEGIN IMMEDIATE")
        for table in missing_tables:
            cursor.execute(_create_statement(database, table))
            if table.is_list:
                cursor.execute(_index_statement(database, table))
        connection.commit()


def _fetch_batches(
    database: Database,
    schema: pa.Schema,
    queries: list[tuple[str, Sequence]],
    places: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with database.connect() as connection:
        cursor = connection.cursor()
        for query_index in (
            index for batch in places for index in batch["id"].to_pylist()
        ):
            cursor.execute(*queries[query_index])
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                # Infer types from the values and then cast, since SQLite has no boolean or timestamp type.
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))), schema.names
                ).cast(schema)


def read_rows(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    split_by: str,
) -> DataFrame:
    """Read the columns in ``schema``, range-partitioned on the indexed ``split_by`` column with sampled boundaries."""
    source_table = database.table(table)
    key = database.columns(table, [split_by])
    placeholder = database.placeholder
    stride = min(_SAMPLES_PER_QUERY, ROWS_PER_QUERY)
    sample_clause = f"TABLESAMPLE BERNOULLI ({100 * stride / ROWS_PER_QUERY}) WHERE"
    if database.is_sqlite:
        sample_clause = f"WHERE random() % {ROWS_PER_QUERY // stride} = 0 AND"
    sampled_keys = database.values(
        f"SELECT DISTINCT {key} FROM {source_table} {sample_clause} {key} IS NOT NULL ORDER BY {key}"
    )
    boundaries = sampled_keys[stride - 1 :: stride]
    inner_ranges = [
        (f"{key} >= {placeholder} AND {key} < {placeholder}", bounds)
        for bounds in pairwise(boundaries)
    ]
    outer_ranges = [
        (f"{key} IS NULL", []),
        (f"{key} < {placeholder}", boundaries[:1]),
        (f"{key} >= {placeholder}", boundaries[-1:]),
    ]
    predicates, bounds = zip(
        *inner_ranges, *(outer_ranges if boundaries else [("1 = 1", [])])
    )

    arrow_schema = to_arrow_schema(schema)
    statements = [
        f"SELECT {database.columns(table, schema.names)} FROM {source_table} WHERE {predicate}"
        for predicate in predicates
    ]
    query_index_df = spark.range(
        len(statements), numPartitions=min(len(statements), database.connections)
    )
    return query_index_df.mapInArrow(
        partial(_fetch_batches, database, arrow_schema, list(zip(statements, bounds))),
        schema,
    )
