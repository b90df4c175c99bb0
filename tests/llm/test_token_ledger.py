"""Test incrementally maintained token totals against a full recount of the final corpus."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from subferry.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, text string"
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, f"{tmp_path}/ledger")


def test_totals_reflect_inserts_deletes_and_updates(
    spark, ledger, vocabulary, expected_ids
):
    rng = random.Random(9)
    new_vocabulary = replace(vocabulary, version="newer")
    texts = [*EDGE_CASE_TEXTS, prose(rng, 3000), *(prose(rng) for _ in range(20))]
    rows = [
        (n or None, rng.choice(["web", None]), rng.choice(["en", None]), text)
        for n, text in enumerate(texts)
    ]
    rows += [rows[12], (77, "gone", "en", "the only one of its source")]
    updated_rows = [(doc_id, "web", "fr", prose(rng)) for doc_id, *_ in rows[15:20]]

    def compute_counts(documents: list[tuple], vocab=vocabulary):
        return count_tokens(
            with_conflicting_columns(
                make_dataframe(spark, documents, DOCUMENTS_SCHEMA),
                "n_tokens",
                "tokenizer",
            ),
            vocab,
        )

    batches = [
        inserted(compute_counts(rows)),
        deletion_deltas(compute_counts(rows[-1:])),
    ]
    batches += [
        update_deltas(
            compute_counts(rows[15:20]), compute_counts(updated_rows, new_vocabulary)
        )
    ]
    assert [
        ledger.commit(batches[batch_id], batch_id) for batch_id in (0, 0, 1, 2, 1)
    ] == [True, False, True, True, False]

    expected = {}
    for version, final_rows in (
        (vocabulary.version, rows[:15] + rows[20:-1]),
        ("newer", updated_rows),
    ):
        for _, source, lang, text in final_rows:
            counts = (1, len((text or "").encode()), len(expected_ids(text)))
            expected.setdefault((source, lang, version), []).append(counts)
    assert collect_row_counts(ledger.totals()) == Counter(
        (*group, *map(sum, zip(*group_counts)))
        for group, group_counts in expected.items()
    )
    assert ledger.totals(0).agg(F.sum("n_documents")).first()[0] == len(rows)


def test_rejected_and_failed_batches_leave_ledger_unchanged(spark, ledger):
    counts_df = make_dataframe(spark, [("web", "en", "v", 5, None)], COUNTS_SCHEMA)
    assert ledger.totals().isEmpty()
    assert ledger.commit(inserted(make_dataframe(spark, [], COUNTS_SCHEMA)), 0)
    with pytest.raises(ValueError, match="batch 1 must be committed"):
        ledger.commit(inserted(counts_df), 2)
    with pytest.raises(ValueError, match="deletes more"):
        ledger.commit(deletion_deltas(counts_df), 1)
    with pytest.raises(Exception, match="machine lost"):
        ledger.commit(
            inserted(
                counts_df.withColumn(
                    "lang", F.raise_error("machine lost").cast("string")
                )
            ),
            1,
        )
    assert ledger.next_batch() == 1 and ledger.totals().isEmpty()
    assert ledger.commit(inserted(counts_df), 1)
    assert collect_row_counts(ledger.totals()) == Counter([("web", "en", "v", 1, 5, 0)])


def test_streaming_query_commits_micro_batches(spark, ledger, tmp_path):
    for _ in range(2):
        make_dataframe(spark, [("web", "en", "v", 5, 2)], COUNTS_SCHEMA).write.mode(
            "append"
        ).parquet(f"{tmp_path}/feed")
        stream_df = inserted(
            spark.readStream.schema(COUNTS_SCHEMA).parquet(f"{tmp_path}/feed")
        )
        writer = stream_df.writeStream.foreachBatch(ledger.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()
    assert collect_row_counts(ledger.totals()) == Counter(
        [("web", "en", "v", 2, 10, 4)]
    )
