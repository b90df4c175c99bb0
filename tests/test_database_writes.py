"""Test that the cost of database writes stays proportional to the row count."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from subferry.sources import outputs
from subferry.sources.database import Database, DatabaseTable, create_tables
from subferry.sources.database_writes import _Statements, write_parent_child_rows
from subferry.sources.live import LIVE_TABLES
from tests.test_go_live import execute

LOOKUP_TABLES = [table for table in LIVE_TABLES.values() if table.is_list]


@pytest.fixture
def database(tmp_path) -> Database:
    return Database("sqlite3", f"{tmp_path}/live.db", {"timeout": 60}, connections=2)


@pytest.mark.parametrize("table", LOOKUP_TABLES, ids=lambda table: table.name)
def test_new_lookup_table_is_indexed_by_key(database, table):
    create_tables(database, [table])
    predicate = " AND ".join(f"{column} = '1'" for column in table.key)
    ((*_, plan),) = execute(
        database, f"EXPLAIN QUERY PLAN SELECT * FROM {table.name} WHERE {predicate}"
    )
    assert plan.startswith("SEARCH")


def test_existing_lookup_table_stays_unindexed_and_is_not_scanned_per_row(database):
    table = LIVE_TABLES[outputs.GROUPING]
    vm_steps = []
    execute(database, "CREATE TABLE grouping (name TEXT)")
    create_tables(database, [table])
    assert not execute(database, "PRAGMA index_list(grouping)")
    with database.connect() as connection:
        connection.executemany(
            "INSERT INTO grouping VALUES (?)",
            [(None,), *((f"g{i}",) for i in range(5000))],
        )
        connection.set_progress_handler(lambda: vm_steps.append(1000), 1000)
        incoming_rows = [
            {"name": name} for name in (None, *(f"g{i}" for i in range(4900, 5100)))
        ]
        inserted_keys = _Statements(database, connection.cursor(), table).insert_absent(
            incoming_rows, table.key
        )
    assert set(inserted_keys) == {None, *(f"g{i}" for i in range(5000, 5100))}
    assert sum(vm_steps) < 50 * 5000


def count_commits(database: Database) -> int:
    """Return the commit count from the file change counter in the SQLite header."""
    return int.from_bytes(Path(database.address).read_bytes()[24:28])


def test_large_write_batches_commits(spark, database):
    table = DatabaseTable("numbers", {"id": "bigint"})
    create_tables(database, [table])
    numbers_df = spark.range(100_000).select(F.struct("id").alias("numbers"))
    assert write_parent_child_rows(database, [table], numbers_df) == (100_000, 100_000)
    assert execute(database, "SELECT count(*), max(id) FROM numbers") == [
        (100_000, 99_999)
    ]
    assert count_commits(database) < 25


@pytest.mark.parametrize(
    "module", ["sqlite3", "sqlite3.dbapi2"], ids=["staged", "direct"]
)
def test_preserves_values_and_inserts_children_only_for_new_parents(
    spark, database, module
):
    parent = DatabaseTable(
        "parent",
        {"id": "string", "amount": "bigint", "paid": "boolean", "at": "timestamp"},
    )
    child = DatabaseTable("child", {"id": "string", "note": "string"}, parent="parent")
    create_tables(database, [parent, child])
    execute(database, "INSERT INTO parent (id) VALUES ('b')")
    parent_rows = [
        ("a", 2**62 + 1, True, datetime(1969, 12, 31, 23, 59, 59, 120, UTC)),
        ("b", 1, True, None),
        ("c", None, None, None),
        ("d", -1, False, datetime(2300, 1, 5, tzinfo=UTC)),
    ]
    schema = "parent struct<id string, amount bigint, paid boolean, at timestamp>, child struct<id string, note string>"
    parent_child_df = spark.createDataFrame(
        zip(parent_rows, [("a", "ñ"), ("b", "skipped"), None, ("d", None)]), schema
    )
    assert write_parent_child_rows(
        Database(module, database.address, connections=1),
        [parent, child],
        parent_child_df,
    ) == (4, 3)
    assert execute(database, "SELECT * FROM parent ORDER BY id") == [
        ("a", 2**62 + 1, 1, "1969-12-31T23:59:59.000120+00:00"),
        ("b", None, None, None),
        ("c", None, None, None),
        ("d", -1, 0, "2300-01-05T00:00:00+00:00"),
    ]
    assert execute(database, "SELECT * FROM child ORDER BY id") == [
        ("a", "ñ"),
        ("d", None),
    ]
