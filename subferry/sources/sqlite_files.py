"""Ingest extracts delivered as the legacy system's SQLite files.

When the folder is mounted on the executors, tasks read rowid ranges, so even a single large file is
read in parallel. SQLite cannot seek in HDFS or an object store, so files stored there are first
copied block by block, in parallel, to a mounted staging folder. If no such folder is available, each
file is loaded whole by a single task. The files must not be modified during ingestion.
"""

import os
import re
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial
from math import ceil, gcd
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from subferry.sources.control_totals import compute_control_totals
from subferry.sources.files import SharedPath
from subferry.sources.inputs import (
    LEGACY_CLIENT,
    LEGACY_GROUP,
    LEGACY_PLAN,
    LEGACY_PRINT,
    LEGACY_SERVER,
)
from subferry.sources.scratch import materialize, create_scratch_folder, scratch_scope
from subferry.sources.tables import Table, write_source_tables

# Maps each extract to its SQLite table name and column names (in schema order, excluding ord).
SQLITE_TABLE_MAPPING = {
    LEGACY_CLIENT: (
        "client",
        "AccountName, ClientName, ServerLocation, Address, Facebook, ContactNumber, Email, DateEntry, NetPlan, "
        "AmountDue, DueDate, LatestReceipt, Status, PaymentStatus, Note, LatestBilling, SubscriptionCover, "
        "IPaddress, Balance, Password, Grouping, ConnectionType, AccountNumber, Profile, DisconnectionMode, "
        "SubscriptionMode, AuthenticationMode, saved_at",
    ),
    LEGACY_PRINT: ("print", "AccountNumber, AccountName, Type, Amount Due, printed_at"),
    LEGACY_PLAN: ("NetPlan", "Name, Speed, Price, Tx, Rx"),
    LEGACY_SERVER: ("Servers", "Location, Address, Port, User, Password"),
    LEGACY_GROUP: ("GroupManager", "GroupCode, Name"),
}

ROWS_PER_TASK = 250_000
_ROWS_PER_BATCH = 5_000
# Minimum row size, used to cap the task count for files with sparse rowids.
_MIN_ROW_BYTES = 8
# Size of the ord range reserved for each file when ord is derived from rowid.
_POSITIONS_PER_FILE = 2**40
_BLOCK_BYTES = 1 << 20
# Maximum file size that Spark can load as a single binary record.
MAX_WHOLE_FILE_BYTES = 2_000_000_000

# Success markers and checksum files written alongside data files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_MAX_TEXT_COLUMNS = max(len(table.columns) for table in SQLITE_TABLE_MAPPING) - 1

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def _connect_read_only(
    path: str, content: bytes | None = None
) -> Iterator[sqlite3.Connection]:
    """Open a mounted file read-only, or load ``content`` into an in-memory database if provided."""
    uri = f"file:{quote(path)}?mode=ro&immutable=1" if content is None else ":memory:"
    try:
        with closing(sqlite3.connect(uri, uri=True)) as database:
            if content is not None:
                database.deserialize(content)
            yield database
    except sqlite3.Error as error:
        raise OSError(f"cannot read {basename(path)}: {error}") from error


def _get_rowid_ranges(
    database: sqlite3.Connection, selects: dict[str, str]
) -> Iterator[dict]:
    """Validate that all tables and columns exist, and yield the rowid range of each non-empty table."""
    for name, select in selects.items():
        database.execute(select, (0, -1))
        bounds_query = f"SELECT (SELECT min(rowid) FROM `{name}`), (SELECT max(rowid) FROM `{name}`)"
        min_rowid, max_rowid = database.execute(bounds_query).fetchone()
        if min_rowid is not None:
            yield {"name": name, "first": min_rowid, "last": max_rowid}


def _read_range(
    database: sqlite3.Connection, select: str, rowid_range: dict, width: int
) -> Iterator[pa.RecordBatch]:
    """Read a rowid range as Arrow batches matching ``_row_schema``."""
    cursor = database.execute(select, (rowid_range["first"], rowid_range["last"]))
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        ords, *text_columns = zip(*rows)
        text_columns += [[None] * len(rows)] * (width - len(text_columns))
        source_metadata = {
            name: [rowid_range[name]] * len(rows) for name in ("name", "file_number")
        }
        text_arrays = {
            f"text{index}": pa.array(column, pa.string())
            for index, column in enumerate(text_columns)
        }
        yield pa.record_batch(
            source_metadata | {"ord": pa.array(ords, pa.int64())} | text_arrays
        )


def _row_schema(width: int) -> str:
    return ", ".join(
        [
            "name string, file_number bigint, ord bigint",
            *(f"text{n} string" for n in range(width)),
        ]
    )


def _inspect_files(
    selects: dict[str, str], files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in files for row in batch.to_pylist()):
        with _connect_read_only(file["path"]) as database:
            yield from (
                pa.RecordBatch.from_pylist([file | bounds])
                for bounds in _get_rowid_ranges(database, selects)
            )


def _read_ranges(
    select: str, width: int, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rowid_range in (row for batch in ranges for row in batch.to_pylist()):
        with _connect_read_only(rowid_range["path"]) as database:
            yield from _read_range(database, select, rowid_range, width)


def _read_whole(
    selects: dict, numbers: dict[str, int], files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in files for row in batch.to_pylist()):
        with _connect_read_only(file["path"], file.pop("content")) as database:
            for bounds in _get_rowid_ranges(database, selects):
                rowid_range = bounds | {"file_number": numbers[basename(file["path"])]}
                yield from _read_range(
                    database, selects[bounds["name"]], rowid_range, _MAX_TEXT_COLUMNS
                )


def _write_blocks(
    path: str, block_bytes: int, blocks: Iterator[tuple[int, bytes]]
) -> list:
    with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o600), "wb") as staged_file:
        for block_index, block in blocks:
            staged_file.seek(block_index * block_bytes)
            staged_file.write(block)
    return []


def _build_range_query(table: Table, raw: bool) -> str:
    """Build a rowid range query. SQLite is dynamically typed, so all columns except ``ord`` are read as text."""
    name, columns = SQLITE_TABLE_MAPPING[table]
    select_exprs = (
        (
            "NULL"
            if raw and field.dataType == TimestampType()
            else f"CAST(`{column}` AS TEXT)"
        )
        for column, field in zip(
            columns.split(", "), table.schema.fields[1:], strict=True
        )
    )
    return f"SELECT {'rowid' if raw else '`ord`'}, {', '.join(select_exprs)} FROM `{name}` WHERE rowid BETWEEN ? AND ?"


def _list_database_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a mapping of file path to size in bytes, sorted by file name."""
    all_files = SharedPath(spark, folder).files()
    files = {
        file: all_files[file]
        for file in sorted(all_files)
        if not _MARKER_FILE_PATTERN.fullmatch(basename(file))
    }
    if not files:
        raise FileNotFoundError(f"no database files in {folder}")
    for file, size in files.items():
        if size == 0:
            raise OSError(f"cannot read {basename(file)}: the file is empty")
        if basename(file)[0] in "_." and SharedPath(spark, folder).mounted_at() is None:
            raise OSError(
                f"cannot read {basename(file)}: Spark does not fetch a file whose name starts like this"
            )
    return files


def _stage_files(spark: SparkSession, files: dict[str, int], mount: str) -> None:
    """Copy files to a mounted folder. Each task streams one input split, and task retries are idempotent."""
    copy_rdds = []
    for file, size in files.items():
        block_bytes = gcd(size, _BLOCK_BYTES)
        blocks = spark.sparkContext.newAPIHadoopFile(
            re.sub(r"[][*?{}\\]", r"\\\g<0>", file),
            "org.apache.spark.input.FixedLengthBinaryInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.BytesWritable",
            conf={
                "org.apache.spark.input.FixedLengthBinaryInputFormat.recordLength": str(
                    block_bytes
                )
            },
        )
        copy_rdds.append(
            blocks.mapPartitions(
                partial(_write_blocks, f"{mount}/{basename(file)}", block_bytes)
            )
        )
    spark.sparkContext.union(copy_rdds).count()


def _read_mounted(
    spark: SparkSession, files: dict[str, int], mount: str, selects: dict
) -> dict[Table, DataFrame]:
    """Validate every file, then return a DataFrame per table that reads rowid ranges in parallel."""
    paths = [f"{mount}/{basename(file)}" for file in files]
    parallelism = spark.sparkContext.defaultParallelism
    listing = pa.table(
        {"path": paths, "bytes": list(files.values()), "file_number": range(len(files))}
    )
    schema = "path string, bytes bigint, file_number bigint, name string, first bigint, last bigint"
    bounds_df = (
        spark.createDataFrame(listing)
        .repartition(parallelism)
        .mapInArrow(partial(_inspect_files, selects), schema)
    )
    rowid_span = F.col("last") - F.col("first") + 1
    bounds_df = bounds_df.withColumn(
        "ids_per_row", F.ceil(rowid_span / (F.col("bytes") / _MIN_ROW_BYTES))
    )
    stride = F.col("ids_per_row") * ROWS_PER_TASK
    ranges_df = bounds_df.withColumn(
        "first", F.explode(F.sequence("first", "last", stride))
    )
    ranges_df = materialize(
        ranges_df.withColumn("last", F.col("first") + (F.least(rowid_span, stride) - 1))
    )

    stats_df = ranges_df.groupBy("name").agg(
        F.count("*"), F.sum(rowid_span / F.col("ids_per_row"))
    )
    stats_by_table = {name: stats for name, *stats in stats_df.collect()}
    table_dfs = {}
    for table, (name, _) in SQLITE_TABLE_MAPPING.items():
        (range_count, estimated_rows), width = (
            stats_by_table.get(name, (1, 0)),
            len(table.columns) - 1,
        )
        table_ranges_df = ranges_df.filter(F.col("name") == name).repartition(
            max(ceil(estimated_rows / ROWS_PER_TASK), min(range_count, parallelism))
        )
        table_dfs[table] = table_ranges_df.mapInArrow(
            partial(_read_ranges, selects[name], width), _row_schema(width)
        )
    return table_dfs


def _read_unmounted(
    spark: SparkSession, files: dict[str, int], folder: str, selects: dict
) -> dict[Table, DataFrame]:
    """Return a DataFrame for each of the five tables, fetching each file only once."""
    if (max_size := max(files.values())) > MAX_WHOLE_FILE_BYTES:
        raise OSError(
            f"a file of {max_size} bytes in {folder} needs a staging folder that is mounted on the executors"
        )
    file_numbers = {basename(file): number for number, file in enumerate(files)}
    files_df = spark.read.format("binaryFile").load(folder).select("path", "content")
    df = materialize(
        files_df.mapInArrow(
            partial(_read_whole, selects, file_numbers), _row_schema(_MAX_TEXT_COLUMNS)
        )
    )
    return {
        table: df.filter(F.col("name") == name)
        for table, (name, _) in SQLITE_TABLE_MAPPING.items()
    }


def _cast_to_schema(df: DataFrame, table: Table, raw: bool) -> DataFrame:
    ord_column = F.col("ord") + (
        F.col("file_number") * _POSITIONS_PER_FILE if raw else 0
    )
    text_columns = (
        F.col(f"text{index}").alias(name)
        for index, name in enumerate(table.columns[1:])
    )
    return df.select(ord_column.alias("ord"), *text_columns).withColumns(
        table.converted_from_text()
    )


def ingest_databases(
    spark: SparkSession,
    files: str,
    landing: str,
    raw: bool = False,
    staging: str | None = None,
) -> DataFrame:
    """Ingest the five legacy tables from a folder of SQLite files into ``landing`` and return their control totals.

    Reads all files except ``_SUCCESS`` and checksums. Nothing is written unless every file can be opened and
    has all required tables and columns. ``raw`` files come directly from the legacy system and lack ``ord``,
    ``saved_at`` and ``printed_at``. Their rows are ordered by file name and rowid, and the timestamps are null.
    Unmounted files are staged in a new folder under ``staging``, which defaults to the shared folder.
    """
    file_sizes = _list_database_files(spark, files)
    mount = SharedPath(spark, files).mounted_at()
    selects = {
        name: _build_range_query(table, raw)
        for table, (name, _) in SQLITE_TABLE_MAPPING.items()
    }
    with scratch_scope():
        if mount is None and (
            mount := SharedPath(
                spark, create_scratch_folder(spark, "staging", staging)
            ).mounted_at()
        ):
            _stage_files(spark, file_sizes, mount)
        table_dfs = (
            _read_mounted(spark, file_sizes, mount, selects)
            if mount
            else _read_unmounted(spark, file_sizes, files, selects)
        )
        write_source_tables(
            spark,
            landing,
            {
                table: _cast_to_schema(table_dfs[table], table, raw)
                for table in SQLITE_TABLE_MAPPING
            },
        )
    return compute_control_totals(spark, landing, SQLITE_TABLE_MAPPING)
