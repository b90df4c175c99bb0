"""Test helpers for building small source directories and comparing results."""

import json
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from subferry.sources.inputs import LEGACY_TABLES, SNAPSHOT_TABLES
from subferry.sources.tables import Table

SOURCE_TABLES = (*LEGACY_TABLES, *SNAPSHOT_TABLES)


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2023-01-01."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def client(ordinal: int, account: str | None, **fields) -> dict:
    """Build a client row whose defaults pass both migrations and the audit; ``fields`` overrides them."""
    defaults = {
        "client_name": "Ana Cruz",
        "date_entry": "1/5/2020",
        "contact_number": "09171234567",
    }
    return {
        "ord": ordinal,
        "account_number": account,
        "email": "a@b.example",
        **defaults,
        **fields,
    }


def print_log_row(
    ordinal: int,
    account: str | None,
    doc_type: str,
    printed_at: datetime | None,
    amount: str | None = "10",
) -> dict:
    return {
        "ord": ordinal,
        "account_number": account,
        "doc_type": doc_type,
        "printed_at": printed_at,
        "amount_due": amount,
    }


def write_table(path: Path | str, table: Table, rows: list[dict]) -> None:
    """Atomically write rows to a single Parquet file, filling missing columns with nulls."""
    assert {column for row in rows for column in row} <= set(table.columns)
    staging_path = Path(path).with_name("_unfinished")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), staging_path
    )
    staging_path.rename(path)


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    for table in SOURCE_TABLES:
        write_table(table.path_in(source_dir), table, tables.pop(table.name, []))
    assert not tables
    return str(source_dir)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    arrays = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return Counter(zip(*(column.to_pylist() for column in arrays)))


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_duckdb_query(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    columns, rows = run_duckdb_query(source_dir, sql)
    assert result_df.columns == columns
    actual = collect_row_counts(result_df)
    expected = Counter(rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan directly, since capturing ``explain`` output is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and count the rows its tasks read from files, using an event log written to ``log_dir``."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable automatic broadcast joins to mimic full-scale data, and vary session settings that must not affect results.
NON_DEFAULT_SESSION_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.session.timeZone": "America/Santiago",
    "spark.sql.ansi.enabled": "false",
}
