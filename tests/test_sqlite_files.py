"""Tests for ingesting SQLite extracts."""

import sqlite3
import uuid
from collections import Counter
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest

from subferry.session import changed_settings
from subferry.sources import sqlite_files
from subferry.sources.inputs import LEGACY_GROUP, LEGACY_PRINT
from subferry.sources.sqlite_files import SQLITE_TABLE_MAPPING, ingest_databases
from subferry.sources.tables import read_table
from tests.odd_tables import build_edge_case_tables
from tests.support import NON_DEFAULT_SESSION_CONF, collect_row_counts


def write_database(
    path: Path, tables: dict[str, list[dict]], post_load_sql: str = ""
) -> None:
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as connection:
        for table, (name, columns) in SQLITE_TABLE_MAPPING.items():
            connection.execute(
                f"CREATE TABLE `{name}` (ord, `{columns.replace(', ', '`, `')}`)"
            )
            for row in tables.get(table.name, []):
                values = [row.get(column) for column in table.columns]
                serialized_values = [
                    value.isoformat() if isinstance(value, datetime) else value
                    for value in values
                ]
                connection.execute(
                    f"INSERT INTO `{name}` VALUES ({', '.join('?' * len(values))})",
                    serialized_values,
                )
        connection.executescript(post_load_sql)
        connection.commit()


def to_spark_only_uri(spark, directory: Path) -> str:
    """Mount the directory at a ViewFS URI that only Spark can open, simulating HDFS or an object store."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./folder", directory.as_uri()
    )
    return f"viewfs://{mount_table}/folder"


@pytest.mark.parametrize("access", ["mounted", "staged", "whole"])
def test_ingested_tables_match_source_regardless_of_row_distribution(
    spark, odd_source, tmp_path, monkeypatch, access
):
    if access != "whole":
        monkeypatch.setattr(sqlite_files, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(sqlite_files, "ROWS_PER_TASK", 100)
    tables = build_edge_case_tables()
    source_dir = tmp_path / "files"
    write_database(
        source_dir / "small #1?.db", {name: rows[:3] for name, rows in tables.items()}
    )
    write_database(
        source_dir / "large ñ%20.db", {name: rows[3:] for name, rows in tables.items()}
    )
    write_database(source_dir / "empty.db", {})
    original_contents = {file: file.read_bytes() for file in source_dir.iterdir()}

    input_path = (
        str(source_dir) if access == "mounted" else to_spark_only_uri(spark, source_dir)
    )
    staging_uri = to_spark_only_uri(spark, tmp_path) if access == "whole" else None
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        control_totals = collect_row_counts(
            ingest_databases(
                spark, input_path, f"{tmp_path}/landing", staging=staging_uri
            )
        )
    assert {
        file: file.read_bytes() for file in source_dir.iterdir()
    } == original_contents
    expected = Counter()
    for table in SQLITE_TABLE_MAPPING:
        assert collect_row_counts(
            read_table(spark, f"{tmp_path}/landing", table)
        ) == collect_row_counts(read_table(spark, odd_source, table))
        for column in table.reportable_text_columns:
            values = [row.get(column) for row in tables[table.name]]
            total_length = sum(len(value or "") for value in values)
            expected[
                table.name,
                column,
                len(values),
                values.count(None),
                values.count(""),
                total_length,
            ] += 1
    assert control_totals == expected


def test_raw_files_are_ordered_by_name_and_row_id_and_read_as_text(spark, tmp_path):
    legacy_schema_sql = """
        DROP TABLE print; CREATE TABLE print (AccountNumber, AccountName, Type, `Amount Due`);
        ALTER TABLE client DROP COLUMN saved_at; ALTER TABLE GroupManager DROP COLUMN ord;
        INSERT INTO print VALUES (7, 'ana', 'BILL', 12.5);
        INSERT INTO GroupManager (rowid, Name) VALUES (9000000000, '{0}2'), (3, '{0}1');
    """
    for name in "ba":
        write_database(tmp_path / "files" / name, {}, legacy_schema_sql.format(name))
    ingest_databases(spark, f"{tmp_path}/files", f"{tmp_path}/landing", raw=True)
    groups_df = read_table(spark, f"{tmp_path}/landing", LEGACY_GROUP).orderBy("ord")
    assert [group.name for group in groups_df.collect()] == ["a1", "a2", "b1", "b2"]
    print_log_df = read_table(spark, f"{tmp_path}/landing", LEGACY_PRINT).drop("ord")
    assert collect_row_counts(print_log_df) == Counter(
        {("7", "ana", "BILL", "12.5", None): 2}
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ("DROP TABLE Servers", "no such table: Servers"),
        ("ALTER TABLE NetPlan DROP COLUMN Tx", "no such column: Tx"),
        # Dummy file contents for testing.
        (b"not a database, just some text" * 20, "not a database"),
        (b"", "the file is empty"),
    ],
)
def test_invalid_file_fails_ingestion_before_any_write(
    spark, tmp_path, damage, complaint
):
    write_database(tmp_path / "files" / "good.db", {})
    if isinstance(damage, bytes):
        (tmp_path / "files" / "bad.db").write_bytes(damage)
    else:
        write_database(tmp_path / "files" / "bad.db", {}, damage)
    with pytest.raises(Exception, match=f"bad.db: .*{complaint}"):
        ingest_databases(spark, f"{tmp_path}/files", f"{tmp_path}/landing")
    assert not (tmp_path / "landing").exists()


def test_hidden_files_are_ingested_locally_and_rejected_on_remote_storage(
    spark, tmp_path
):
    source_dir = tmp_path / "files"
    for ordinal, name in enumerate(["a.db", "_b.db", ".c.db"]):
        write_database(
            source_dir / name, {"legacy_group": [{"ord": ordinal, "name": name}]}
        )
    (source_dir / "_SUCCESS").touch()
    ingest_databases(spark, str(source_dir), f"{tmp_path}/landing")
    assert read_table(spark, f"{tmp_path}/landing", LEGACY_GROUP).count() == 3
    with pytest.raises(OSError, match="cannot read .c.db"):
        ingest_databases(
            spark, to_spark_only_uri(spark, source_dir), f"{tmp_path}/refused"
        )


def test_file_too_large_for_one_task_requires_staging_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sqlite_files, "MAX_WHOLE_FILE_BYTES", 100)
    write_database(tmp_path / "files" / "a.db", {})
    remote_uri = to_spark_only_uri(spark, tmp_path)
    with pytest.raises(OSError, match="staging folder"):
        ingest_databases(
            spark, f"{remote_uri}/files", f"{tmp_path}/landing", staging=remote_uri
        )


def test_empty_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_databases(spark, str(tmp_path), f"{tmp_path}/landing")
