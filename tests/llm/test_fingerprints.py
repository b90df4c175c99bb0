"""Tests for fingerprint similarity against the exact Jaccard similarity of full LZ phrase dictionaries."""

import random

from subferry.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    likeness,
    extract_lz_phrases,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
)


def compare_fingerprints(spark, pairs: list[tuple]) -> list[dict]:
    pairs_df = with_conflicting_columns(
        make_dataframe(spark, pairs, "text string, other string")
    )
    fingerprints_df = pairs_df.withColumns(
        {"one": fingerprint("text"), "two": fingerprint("other")}
    )
    return records(fingerprints_df.withColumn("likeness", likeness("one", "two")))


def shingle_jaccard(row: dict) -> float:
    left = extract_lz_phrases(row["text"] or "")
    right = extract_lz_phrases(row["other"] or "")
    return len(left & right) / len(left | right) if left or right else 1.0


def test_each_lz_phrase_is_shortest_unseen_prefix():
    assert extract_lz_phrases("aababbabbb😀a") == {"a", "ab", "abb", "abbb", "😀"}


def test_similarity_is_exact_for_small_dictionaries(spark):
    for row in compare_fingerprints(
        spark, [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    ):
        assert row["likeness"] == shingle_jaccard(row)
        assert (row["one"] == row["two"]) == (
            (row["text"] or "") == (row["other"] or "")
        )


def test_similarity_approximates_full_text_jaccard_for_large_dictionaries(spark):
    rng = random.Random(7)
    prefixes = [prose(rng, num_lines) for num_lines in (*range(2, 40), 5000)]
    pairs = [
        (prefix, f"{prefix}\n{prose(rng, prefix.count(chr(10)))}")
        for prefix in prefixes
    ]
    rows = compare_fingerprints(spark, [*pairs, *zip(prefixes, prefixes[1:])])
    errors = [abs(row["likeness"] - shingle_jaccard(row)) for row in rows]
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.04
    assert max(len(row["one"]) for row in rows) == SIGNATURE_SIZE


def test_empty_input_returns_no_rows(spark):
    assert compare_fingerprints(spark, []) == []
