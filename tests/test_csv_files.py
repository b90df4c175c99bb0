"""Test reading and writing CSV extracts. The malformed records and edge-case strings are synthetic."""

from collections import Counter
from itertools import product

import pytest

from subferry.session import changed_settings
from subferry.sources.csv_files import (
    CLIENT_QUARANTINE,
    ingest_client_csv,
    read_csv,
    write_csv,
)
from subferry.sources.inputs import LEGACY_CLIENT, LEGACY_GROUP
from subferry.sources.tables import read_table
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    collect_as_dict,
    client,
    collect_row_counts,
)


def test_round_trip_preserves_all_values(spark, make_source, tmp_path):
    alphabet = 'a ,"\\\r\n#\t\0\N{ZERO WIDTH NO-BREAK SPACE}📶'
    texts = [
        "".join(characters)
        for length in range(4)
        for characters in product(alphabet, repeat=length)
    ]
    edge_case_rows = [
        client(10**6 + n, text, account_name=text, authentication_mode=text)
        for n, text in enumerate(texts)
    ]
    clients_df = read_table(
        spark,
        make_source(
            legacy_client=build_edge_case_tables()["legacy_client"] + edge_case_rows
        ),
        LEGACY_CLIENT,
    )
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        write_csv(clients_df.repartition(3), f"{tmp_path}/files")
        outcomes_df = ingest_client_csv(
            spark, f"{tmp_path}/files", f"{tmp_path}/landing"
        )
    assert collect_row_counts(outcomes_df, "outcome") == Counter(
        {("loaded",): clients_df.count()}
    )
    assert collect_row_counts(
        read_table(spark, f"{tmp_path}/landing", LEGACY_CLIENT)
    ) == collect_row_counts(clients_df)


def test_malformed_records_are_quarantined_without_raw_text(spark, tmp_path):
    (input_dir := tmp_path / "my files").mkdir()
    header = ",".join(LEGACY_CLIENT.columns)
    empty_fields = "," * (len(LEGACY_CLIENT.columns) - 1)
    records = [
        '1,"made-up-secret, ""cut""\noff"',
        f"2{empty_fields},extra",
        f"3{empty_fields}never",
        f"4{empty_fields}",
        empty_fields,
    ]
    (input_dir / "broken [1].csv").write_text("\n".join([header, *records]))
    (input_dir / "whole.csv").write_text(f"{header}\n5{empty_fields}\n")

    outcomes_df = ingest_client_csv(spark, str(input_dir), f"{tmp_path}/landing")
    expected_quarantined = dict.fromkeys([1, 2, 3, None], "quarantined")
    assert collect_as_dict(outcomes_df, "ord", "outcome") == expected_quarantined | {
        4: "loaded",
        5: "loaded",
    }
    quarantine_df = read_table(spark, f"{tmp_path}/landing", CLIENT_QUARANTINE)
    assert collect_row_counts(quarantine_df, "ord", "fields", "reason") == Counter(
        [
            (1, 2, "too_few_fields"),
            (2, 30, "too_many_fields"),
            (3, None, "unreadable_value"),
            (None, None, "null_ord"),
        ]
    )
    assert "made-up-secret" not in str(quarantine_df.collect())


def test_reads_crlf_line_endings(spark, tmp_path):
    (tmp_path / "groups.csv").write_bytes(
        b'ord,group_code,name\r\n1,,"a\nb"\r\n2,"",c\r\n'
    )
    groups_df = read_csv(spark, str(tmp_path), LEGACY_GROUP, windows_lines=True)
    assert collect_row_counts(groups_df, *LEGACY_GROUP.columns, "reason") == Counter(
        [(1, None, "a\nb", None), (2, "", "c", None)]
    )


@pytest.mark.parametrize("header", ["ord,name,group_code", "ord,group_code"])
def test_header_mismatch_in_any_file_raises(spark, tmp_path, header):
    (tmp_path / "1.csv").write_text("ord,group_code,name\n1,a,b\n")
    (tmp_path / "2.csv").write_text(f"{header}\n2,a,b\n")
    with pytest.raises(Exception, match="2.csv"):
        read_csv(spark, str(tmp_path), LEGACY_GROUP).collect()
