"""Test reports on the sample corpus against SQL or plain Python reference implementations."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from subferry.llm.bpe import encoding_report
from subferry.llm.decontamination import CONTAMINATION_REPORT_SQL, contamination_report
from subferry.llm.html_text import extract_page_texts
from subferry.llm.jaccard import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from subferry.llm.quality import quality_report
from subferry.llm.repeats import repeated_passage_report
from subferry.llm.secret_scan import secret_report
from tests.llm.support import records
from tests.llm.test_repeats import brute_force_repeats
from tests.support import collect_row_counts


def read_column_by_id(source_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_source) -> dict[int, str]:
    return read_column_by_id(sample_source, "documents", "text")


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL),
        (contamination_report, CONTAMINATION_REPORT_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_report_matches_reference_sql(spark, sample_source, report, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_source}/{table}.parquet'"
            )
        assert collect_row_counts(report(spark, sample_source)) == Counter(
            connection.execute(sql).fetchall()
        )


def test_repeated_passage_report(spark, sample_source, texts):
    repeats_by_text = brute_force_repeats(list(texts.values()), 200)
    expected = Counter()
    for doc_id, text in texts.items():
        spans, retained_bytes = repeats_by_text[text]
        expected[
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        ] += 1
    assert collect_row_counts(repeated_passage_report(spark, sample_source)) == expected


def test_encoding_report(spark, sample_source, texts, expected_ids):
    expected = Counter()
    for doc_id, text in texts.items():
        ids = expected_ids(text)
        expected[
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        ] += 1
    assert collect_row_counts(encoding_report(spark, sample_source)) == expected


def test_extract_page_texts(spark, sample_source):
    expected = Counter()
    for page_id, page_html in read_column_by_id(sample_source, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, text, len(text)] += 1
    assert (
        collect_row_counts(
            extract_page_texts(spark, sample_source), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_quality_report_on_held_out_documents(spark, sample_source, texts):
    labels = read_column_by_id(sample_source, "labels", "quality")
    scored = records(quality_report(spark, sample_source))
    assert {row["doc_id"]: row["held_out"] for row in scored} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in texts
    }
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
