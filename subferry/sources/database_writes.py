"""Idempotent parallel writes to a relational database.

Spark's JDBC sink can only append, which duplicates rows when a task is retried. Here every statement is
conditional on the current database state, so any task, or the whole job, can safely be rerun. Written row
counts exclude rows already committed by a failed attempt.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subferry.sources.database import Database, DatabaseTable, create_tables
from subferry.sources.scratch import materialize

# Keeps a statement for the widest table below SQLite's limit of 32,766 parameters.
ROWS_PER_STATEMENT = 1000
# Each commit waits for a disk flush, so a task's transactions start at one statement and double up to this size.
ROWS_PER_TRANSACTION = 10_000

# Lookup rows with a null in their key never match, so this internal table tracks which ones were already sent.
SENT_ROWS = DatabaseTable("migration_sent_rows", {"row_key": "string"}, ("row_key",))

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Statements:
    """Builds and executes SQL statements for one table within a cursor's open transaction."""

    SETTINGS: Sequence[str] = ()

    def __init__(self, database: Database, cursor, table: DatabaseTable):
        self._cursor = cursor
        self._mark = database.placeholder
        self._table = table
        self._name = database.table(table.name)
        self._columns = partial(database.columns, table.name)
        self._names = list(table.types)
        self._offered = np.empty(0, object)
        self._into = f"INSERT INTO {self._name} ({self._columns(self._names)})"

    def key_of(self, row: dict) -> tuple:
        return tuple(row[name] for name in self._table.key)

    def _executed(
        self, prefix: str, columns: Sequence[str], rows: Sequence[Sequence], suffix: str
    ) -> Iterator:
        """Execute one statement per chunk of rows, yielding the cursor after each. ``columns`` sets the value types."""
        # Cast explicitly, since PostgreSQL infers an all-null column as text.
        types = self._table.types
        placeholders = (
            f"CAST({self._mark} AS BIGINT)" if types[name] == "bigint" else self._mark
            for name in columns
        )
        row_template = f"({', '.join(placeholders)})"
        values = np.asarray(rows, object)
        for start in range(0, len(values), ROWS_PER_STATEMENT):
            chunk = values[start : start + ROWS_PER_STATEMENT]
            values_sql = ", ".join([row_template] * len(chunk))
            self._cursor.execute(
                f"{prefix} VALUES {values_sql} {suffix}", chunk.ravel().tolist()
            )
            yield self._cursor

    def _run(
        self, prefix: str, columns: Sequence[str], rows: Sequence[Sequence], suffix: str
    ) -> list[tuple]:
        return [
            tuple(row)
            for cursor in self._executed(prefix, columns, rows, suffix)
            for row in cursor.fetchall()
        ]

    def _on_conflict(self) -> str:
        action = "NOTHING"
        if self._table.overwrites:
            non_key_columns = [
                name for name in self._table.types if name not in self._table.key
            ]
            existing = self._columns(non_key_columns, f"{self._name}.")
            incoming = self._columns(non_key_columns, "excluded.")
            action = f"UPDATE SET ({self._columns(non_key_columns)}) = ({incoming}) WHERE ({existing}) IS DISTINCT FROM ({incoming})"
        return (
            ""
            if self._table.is_list
            else f"ON CONFLICT ({self._columns(self._table.key)}) DO {action}"
        )

    def offer(self, rows: Sequence[Sequence]) -> Self:
        """Stage rows for the next ``insert`` or ``insert_counted`` without acquiring a lock."""
        self._offered = np.asarray(rows, object)
        return self

    def _inserted(self, skipped: Sequence[int], suffix: str) -> Iterator:
        return self._executed(
            self._into, self._names, np.delete(self._offered, skipped, axis=0), suffix
        )

    def insert(self) -> dict[tuple, object]:
        """Insert or upsert on the unique key; map each written row's key to the value its child rows reference."""
        generated_columns = ["id"] if self._table.assigns_ids else []
        suffix = f"{self._on_conflict()} RETURNING {self._columns([*generated_columns, *self._table.key])}"
        written_rows = (
            tuple(row)
            for cursor in self._inserted([], suffix)
            for row in cursor.fetchall()
        )
        return {row[len(generated_columns) :]: row[0] for row in written_rows}

    def insert_counted(self, skipped: Sequence[int] = ()) -> int:
        """Write like ``insert``, excluding rows at the ``skipped`` indices, and return the affected row count."""
        return sum(
            cursor.rowcount for cursor in self._inserted(skipped, self._on_conflict())
        )

    def insert_absent(self, rows: list[dict], *keys: Sequence[str]) -> list:
        """Insert rows that match no existing row on any of ``keys``; return the first column of each inserted row."""
        column_aliases = {
            name: f"column{position}"
            for position, name in enumerate(self._table.types, 1)
        }

        def build_anti_join_predicate(key: Sequence[str]) -> str:
            # Look up all keys at once to avoid a full scan per row on unindexed tables.
            existing_key = self._columns(key)
            incoming_key = ", ".join(map(column_aliases.get, key))
            matches_sql = f"SELECT {existing_key} FROM {self._name} WHERE ({existing_key}) IN (SELECT {incoming_key} FROM offered)"
            return f"(({incoming_key}) IN ({matches_sql})) IS NOT TRUE"

        predicate = " AND ".join(map(build_anti_join_predicate, keys))
        suffix = f") SELECT * FROM offered WHERE {predicate} RETURNING {self._columns(list(column_aliases)[:1])}"
        values = [[row[name] for name in self._names] for row in rows]
        return [
            value
            for (value,) in self._run(
                f"{self._into} WITH offered AS (", self._names, values, suffix
            )
        ]

    def smallest(
        self, column: str, key: Sequence[str], key_values: list[tuple]
    ) -> dict[tuple, object]:
        """Return the minimum of ``column`` for each of the ``key_values`` found in the table."""
        key_columns = self._columns(key)
        select_sql = f"SELECT min({self._columns([column])}), {key_columns} FROM {self._name} WHERE ({key_columns}) IN"
        rows = self._run(
            f"{select_sql} (SELECT * FROM (",
            key,
            key_values,
            f") AS wanted) GROUP BY {key_columns}",
        )
        return {row[1:]: row[0] for row in rows}

    def replace_values(self, column: str, changes: list[tuple]) -> None:
        """Compare-and-set ``column``: apply each ``(id, old, new)`` change only if the row still has the old value."""
        value_column = self._columns([column])
        id_column = self._columns(["id"])
        predicate = f"{id_column} = offered.column1 AND {value_column} IS NOT DISTINCT FROM offered.column2"
        update_sql = f"UPDATE {self._name} SET {value_column} = offered.column3 FROM ("
        self._run(
            update_sql,
            ["id", column, column],
            changes,
            f") AS offered WHERE {predicate} RETURNING 1",
        )


class _SingleWriterStatements(_Statements):
    """Statements for SQLite, which allows only one writer at a time.

    Binding parameters takes longer than storing the values. Rows are therefore staged in a temporary table,
    which all connections can do concurrently, and the write lock is held only while copying from it.
    """

    # Keep a transaction's staged rows and dirty pages in memory until it commits.
    SETTINGS = ("PRAGMA temp_store = MEMORY", "PRAGMA cache_size = -65536")

    @property
    def _staged(self) -> str:
        return f'temp."offered_{self._table.name}"'

    def offer(self, rows: Sequence[Sequence]) -> Self:
        self._cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {self._staged} ({self._columns(self._names)})"
        )
        self._cursor.execute(f"DELETE FROM {self._staged}")
        self._run(f"INSERT INTO {self._staged}", self._names, rows, "")
        return self

    def _inserted(self, skipped: Sequence[int], suffix: str) -> Iterator:
        predicate = f"rowid - 1 NOT IN ({', '.join(map(str, skipped))})"
        yield self._cursor.execute(
            f"{self._into} SELECT * FROM {self._staged} WHERE {predicate} {suffix}"
        )


_BatchWriter = Callable[
    [Callable[[DatabaseTable], _Statements], pa.RecordBatch], list[dict]
]


def _split_into_transactions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    size = ROWS_PER_STATEMENT
    for remaining in batches:
        while len(remaining):
            yield remaining[:size]
            remaining = remaining[size:]
            size = min(2 * size, ROWS_PER_TRANSACTION)


def _write_partition(
    database: Database,
    send: _BatchWriter,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with database.connect() as connection:
        statements_cls = _SingleWriterStatements if database.is_sqlite else _Statements
        cursor = connection.cursor()
        for setting in statements_cls.SETTINGS:
            cursor.execute(setting)
        statements_factory = partial(statements_cls, database, cursor)
        for batch in _split_into_transactions(batches):
            results = send(statements_factory, batch)
            connection.commit()
            yield pa.RecordBatch.from_pylist(results, schema)


def _write_partitions(
    database: Database,
    df: DataFrame,
    key: Sequence[Column | str],
    send: _BatchWriter,
    result_ddl: str,
) -> DataFrame:
    """Return the results of ``send`` for each transaction. Writes run lazily, when the result is evaluated."""
    # Partition by key so tasks never share a key and cannot deadlock; sort so each traverses the index in order.
    partitioned_df = df.repartition(database.connections, *key).sortWithinPartitions(
        *key
    )
    schema = StructType.fromDDL(result_ddl)
    return partitioned_df.mapInArrow(
        partial(_write_partition, database, send, to_arrow_schema(schema)), schema
    )


def _format_iso_timestamps(timestamps: pa.Array) -> pa.Array:
    """Format timestamps as ISO 8601 strings in UTC, omitting microseconds when they are zero."""
    iso_strings = pc.replace_substring(
        timestamps.cast(pa.timestamp("us")).cast(pa.string()), " ", "T"
    )
    return pc.binary_join_element_wise(
        pc.replace_substring(iso_strings, ".000000", ""), "+00:00", ""
    )


def _to_parameter_matrix(table: DatabaseTable, rows: pa.StructArray) -> np.ndarray:
    """Convert Arrow rows to a matrix of Python values, one column at a time."""
    values = np.full((len(rows), len(table.types)), None, object)
    for column_index, name in enumerate(table.types):
        column = pc.struct_field(rows, name)
        if pa.types.is_timestamp(column.type):
            column = _format_iso_timestamps(column)
        # Drop nulls first, since integer columns containing nulls would be converted to floats.
        values[np.asarray(column.is_valid()), column_index] = np.asarray(
            column.drop_null()
        )
    return values


def _write_parent_child_batch(
    tables: Sequence[DatabaseTable], on: Callable, families: pa.RecordBatch
) -> list[dict]:
    parent, *children = tables
    parent_rows = _to_parameter_matrix(parent, families[parent.name])
    parent_writer = on(parent).offer(parent_rows)
    if not children and not parent.assigns_ids:
        return [{"offered": len(families), "written": parent_writer.insert_counted()}]

    child_rows = [
        _to_parameter_matrix(child, families[child.name]) for child in children
    ]

    def stage_child_rows(parent_ids: Sequence) -> list[_Statements]:
        for child, rows in zip(children, child_rows):
            rows[:, list(child.types).index(child.key[0])] = parent_ids
        return [on(child).offer(rows) for child, rows in zip(children, child_rows)]

    key_columns = [
        parent_rows[:, list(parent.types).index(name)] for name in parent.key
    ]
    keys = list(zip(*key_columns))
    if parent.assigns_ids:
        ids_by_key = parent_writer.insert()
        if None in ids_by_key.values():
            raise RuntimeError(
                f"the database gives no ids to new rows of {parent.name}"
            )
        child_writers = stage_child_rows(list(map(ids_by_key.get, keys)))
    else:
        child_writers = stage_child_rows(key_columns[0])
        ids_by_key = parent_writer.insert()
    is_written = np.array([key in ids_by_key for key in keys])
    for child, writer in zip(children, child_writers):
        writer.insert_counted(
            skipped=np.flatnonzero(
                ~is_written | np.asarray(families[child.name].is_null())
            )
        )
    return [{"offered": len(families), "written": int(is_written.sum())}]


def write_parent_child_rows(
    database: Database, tables: Sequence[DatabaseTable], families: DataFrame
) -> tuple[int, int]:
    """Write parent rows with their child rows; return the input and written parent row counts.

    ``families`` has one struct column per table, named after it, with the parent first. Child rows are
    written only if their parent was, using its id and the same transaction, so a parent and its children
    are committed atomically.
    """
    key = [F.col(tables[0].name)[name] for name in tables[0].key]
    counts_df = _write_partitions(
        database,
        families,
        key,
        partial(_write_parent_child_batch, tables),
        "offered bigint, written bigint",
    )
    input_count, written_count = counts_df.agg(
        F.sum("offered"), F.sum("written")
    ).first()
    return input_count or 0, written_count or 0


def _write_lookup_batch(
    table: DatabaseTable, id_shift: int, on: Callable, batch: pa.RecordBatch
) -> list[dict]:
    writer, rows = on(table), batch.to_pylist()
    keyed_rows = [row for row in rows if None not in writer.key_of(row)]
    null_key_rows = {row["row_key"]: row for row in rows if None in writer.key_of(row)}
    new_row_keys = (
        on(SENT_ROWS).offer([(row_key,) for row_key in null_key_rows]).insert()
    )
    candidate_rows = keyed_rows + [
        null_key_rows[row_key] for row_key in new_row_keys.values()
    ]
    if "id" not in table.types:
        return [
            {
                "offered": len(rows),
                "written": len(writer.insert_absent(candidate_rows, table.key)),
                "moves": [],
            }
        ]

    inserted_ids = set(writer.insert_absent(candidate_rows, table.key, ["id"]))
    remapped_rows = [
        row | {"id": row["id"] + id_shift}
        for row in candidate_rows
        if row["id"] not in inserted_ids
    ]
    inserted_ids.update(writer.insert_absent(remapped_rows, table.key))
    live_ids = writer.smallest("id", table.key, list(map(writer.key_of, keyed_rows)))
    id_mappings = [(row["id"], live_ids[writer.key_of(row)]) for row in keyed_rows]
    return [
        {
            "offered": len(rows),
            "written": len(inserted_ids),
            "moves": [(old, new) for old, new in id_mappings if old != new],
        }
    ]


def write_lookup_rows(
    database: Database, table: DatabaseTable, df: DataFrame
) -> tuple[int, int, DataFrame | None]:
    """Insert lookup rows with new natural keys; return the input count, written count and id mapping.

    A row keeps its ``id`` if it is unused, and otherwise gets one above the current maximum. The mapping gives the
    ``live_id`` for each ``id`` that differs in the database, or is ``None`` if none do. A row with a null in its key
    is inserted unless an identical row, ignoring the password, was already sent.
    """
    create_tables(database, [SENT_ROWS])
    id_shift = 0
    if "id" in table.types:
        id_column = database.columns(table.name, ["id"])
        (max_live_id,) = database.values(
            f"SELECT max({id_column}) FROM {database.table(table.name)}"
        )
        min_id, max_id = (
            bound or 0 for bound in df.agg(F.min("id"), F.max("id")).first()
        )
        id_shift = max(max_live_id or 0, max_id) + 1 - min_id
    row_json = F.to_json(
        F.struct(F.lit(table.name).alias("table"), *df.drop("password").columns)
    )
    result_ddl = "offered bigint, written bigint, moves array<struct<id: bigint, live_id: bigint>>"
    hashed_df = df.withColumn("row_key", F.sha2(row_json, 256))
    key = [*table.key, "row_key"]
    results_df = materialize(
        _write_partitions(
            database,
            hashed_df,
            key,
            partial(_write_lookup_batch, table, id_shift),
            result_ddl,
        )
    )
    input_count, written_count, remapped_count = results_df.agg(
        F.sum("offered"), F.sum("written"), F.sum(F.size("moves"))
    ).first()
    return (
        input_count or 0,
        written_count or 0,
        results_df.select(F.inline("moves")) if remapped_count else None,
    )


def _write_change_batch(
    table: DatabaseTable, on: Callable, batch: pa.RecordBatch
) -> list[dict]:
    def parse_value(column: str, text: str | None) -> int | str | None:
        return (
            int(text) if text is not None and table.types[column] == "bigint" else text
        )

    writer = on(table)
    changes = batch.to_pylist()
    results = []
    for column in dict.fromkeys(change["column_name"] for change in changes):
        changes_by_id = {
            parse_value("id", change["id"]): change
            for change in changes
            if change["column_name"] == column
        }
        updates = [
            (
                row_id,
                parse_value(column, change["old_value"]),
                parse_value(column, change["new_value"]),
            )
            for row_id, change in changes_by_id.items()
        ]
        writer.replace_values(column, updates)
        current_values = writer.smallest(
            column, ["id"], [(row_id,) for row_id in changes_by_id]
        )
        for row_id, change in changes_by_id.items():
            live_value = (
                None
                if current_values.get((row_id,)) is None
                else str(current_values[row_id,])
            )
            outcome = (
                "gone"
                if (row_id,) not in current_values
                else "applied" if live_value == change["new_value"] else "conflict"
            )
            results.append(change | {"live_value": live_value, "outcome": outcome})
    return results


def write_changes(
    database: Database, table: DatabaseTable, changes_df: DataFrame
) -> DataFrame:
    """Apply field-level updates, given as string columns ``id``, ``column_name``, ``old_value`` and ``new_value``.

    Adds the post-update ``live_value`` and an ``outcome``: ``applied`` if the row has the new value, ``conflict`` if
    it matched neither value and was left unchanged, or ``gone`` if the row does not exist.
    """
    result_ddl = ", ".join(
        f"{name} string" for name in (*changes_df.columns, "live_value", "outcome")
    )
    return materialize(
        _write_partitions(
            database,
            changes_df,
            ["id"],
            partial(_write_change_batch, table),
            result_ddl,
        )
    )
