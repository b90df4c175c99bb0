"""Tests for the corpus pipeline, using a small corpus seeded with one case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    edited,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
)
from tests.llm.test_quality import junk

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMN_NAMES = (
    "score",
    "line_scores",
    "hits",
    "items",
    "n_words",
    "secrets",
    "component_id",
)


def documents(spark, rows):
    return make_dataframe(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a test corpus and return its directory and the expected output texts by document ID."""
    rng = random.Random(14)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = {doc_id: prose(rng, 8) for doc_id in range(100)}
    low_quality_docs = {doc_id: junk(rng) for doc_id in range(100, 160)}
    benchmark_text = prose(rng, 2)
    docs_to_drop = {
        200: clean_docs[1],
        201: edited(rng, clean_docs[2], 1),
        202: f"{prose(rng)}\n{benchmark_text}",
        203: None,
        204: "",
    }
    # The password is a dummy value for the test.
    docs_with_secrets = {3: f"Use password=made-up now.\n{clean_docs[3]}"}
    rows = [
        *(clean_docs | low_quality_docs | docs_to_drop | docs_with_secrets).items(),
        (4, clean_docs[4]),
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in clean_docs | low_quality_docs
    ]
    make_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir), clean_docs | {3: f"Use [REDACTED] now.\n{clean_docs[3]}"}


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, corpus, expected_ids
):
    corpus_dir, expected = corpus
    actual = records(corpus_pipeline.run(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in actual) == list(expected)
    for row in actual:
        text = expected[row["doc_id"]]
        assert (row["token_ids"], row["n_chars"], row["round_trip"]) == (
            expected_ids(text),
            len(text),
            True,
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    corpus_dir, expected = corpus
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, expected[0]),
        *[(50, expected[1])] * 2,
        (51, prose(random.Random(15), 3000)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), *RESULT_COLUMN_NAMES)
    actual = records(stage(spark, input_df, corpus_dir))
    assert {None, 50, 51} <= {row["doc_id"] for row in actual}
    assert all(
        row[column] == column for row in actual for column in RESULT_COLUMN_NAMES
    )
    assert name == "encoding" or list(actual[0]) == input_df.columns
    assert_conflicting_columns_preserved(actual)
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()
