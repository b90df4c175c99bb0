"""Read CSV extracts and write CSV reports.

The format is RFC 4180 with a header: embedded quotes are doubled, backslashes are literal, and quoted
values may span lines. An empty field is null, while ``""`` is an empty string. Multiline CSV is not
splittable, so each file is read by one task and large extracts should be delivered as many files.
"""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.tables import Table, write_source_tables, read_tables

CLIENT_QUARANTINE = Table(
    "legacy_client_quarantine", "ord bigint, file, fields bigint, reason"
)

# Columns included in the ingest report for each loaded record.
_REPORT_COLUMNS = (
    "account_number",
    "client_name",
    "address",
    "contact_number",
    "email",
    "note",
    "saved_at",
)

# Files with malformed records are tracked by path hash bucket, which bounds the set regardless of file count.
_FILE_GROUPS = 4096

_CORRUPT_RECORD_COLUMN = "_broken_record"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV compatible with ``read_csv`` and spreadsheets."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(output_dir)


def _field_count(record: Column) -> Column:
    return F.length(F.regexp_replace(record, r'"[^"]*+"|[^,]', "")) + 1


def read_csv(
    spark: SparkSession, input_dir: str, table: Table, windows_lines: bool = False
) -> DataFrame:
    """Read the CSV records under ``input_dir``, adding the source ``file`` and validation columns.

    ``reason`` is set for malformed records, and ``fields`` holds the field count when it is wrong.
    The read fails if a file's header does not match the table's columns. The raw text of a malformed
    record is dropped, since any of its fields could contain a password.
    """
    # Spark only converts the columns a query selects, which would make malformed record detection depend
    # on the query. Read all columns as strings and cast them here instead.
    raw_df = (
        spark.read.schema(
            ", ".join(
                f"{name} string" for name in (*table.columns, _CORRUPT_RECORD_COLUMN)
            )
        )
        .options(
            **_CSV_OPTIONS,
            lineSep="\r\n" if windows_lines else "\n",
            multiLine=True,
            recursiveFileLookup=True,
        )
        .options(
            enforceSchema=False,
            columnPruning=False,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        # Spark also reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
        .csv(input_dir, nullValue=uuid.uuid4().hex)
    )
    typed_columns = table.converted_from_text()
    has_cast_error = reduce(
        or_,
        (
            F.col(name).isNotNull() & value.isNull()
            for name, value in typed_columns.items()
        ),
    )
    field_count = _field_count(F.col(_CORRUPT_RECORD_COLUMN))
    reason = (
        F.when(field_count < len(table.columns), "too_few_fields")
        .when(field_count.isNotNull(), "too_many_fields")
        .when(has_cast_error, "unreadable_value")
        .when(F.col("ord").isNull(), "null_ord")
    )
    validation_columns = {
        "file": F.col("_metadata.file_path"),
        "fields": field_count,
        "reason": reason,
    }
    return raw_df.withColumns(typed_columns | validation_columns).drop(
        _CORRUPT_RECORD_COLUMN
    )


def ingest_client_csv(
    spark: SparkSession, files: str, landing: str, windows_lines: bool = False
) -> DataFrame:
    """Ingest a directory of client CSV files into the landing directory, quarantining malformed records.

    Returns each record's ``outcome`` (``loaded`` or ``quarantined``), plus the main fields of loaded records.
    Only files found to contain malformed records are parsed a second time. Set ``windows_lines`` for
    CRLF line endings.
    """
    records_df = read_csv(spark, files, LEGACY_CLIENT, windows_lines)
    is_malformed = F.col("reason").isNotNull()
    observation = Observation()
    file_bucket = F.pmod(F.xxhash64("file"), _FILE_GROUPS)
    observed_df = records_df.observe(
        observation, F.collect_set(F.when(is_malformed, file_bucket)).alias("damaged")
    )
    write_source_tables(
        spark, landing, {LEGACY_CLIENT: observed_df.filter(~is_malformed)}
    )
    malformed_df = records_df.filter(
        file_bucket.isin(list(observation.get["damaged"])) & is_malformed
    )
    write_source_tables(spark, landing, {CLIENT_QUARANTINE: malformed_df})

    loaded_df, quarantined_df = read_tables(
        spark, landing, LEGACY_CLIENT, CLIENT_QUARANTINE
    )
    return loaded_df.select(
        "ord", F.lit("loaded").alias("outcome"), *_REPORT_COLUMNS
    ).unionByName(
        quarantined_df.select("ord", F.lit("quarantined").alias("outcome")),
        allowMissingColumns=True,
    )
