"""Tests for BPE encoding and decoding, using tiktoken as a reference and round-trip checks."""

import random

import pytest
from pyspark.sql import functions as F

from subferry.llm.bpe import MAX_QUERY_WORD_BYTES, decode, encode
from subferry.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
    words,
)


def round_trip(spark, texts: list, vocabulary: Vocabulary) -> list[dict]:
    encoded_df = with_conflicting_columns(
        make_dataframe(spark, enumerate(texts))
    ).withColumn("ids", encode("text", vocabulary))
    return records(encoded_df.withColumn("decoded", decode("ids", vocabulary)))


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(8)
    fragments = [*"aet \n\t\r'sé1²٣!_\x00\x1c\x85\u00a0\u2003\u180e\ufeff中ก😀\u0301"]
    fragments += ["  ", "'ll", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 5000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts += [
        char * (MAX_QUERY_WORD_BYTES + delta) for char in "a.- " for delta in (-1, 0, 1)
    ]
    texts += ["".join(words(rng, 5000)), "ha" * 20_000, "中文" * 3000]
    actual = round_trip(spark, texts, vocabulary)
    assert len(actual) == len(texts)
    assert [
        row["text"] for row in actual if row["ids"] != expected_ids(row["text"])
    ] == []
    assert all(row["decoded"] == (row["text"] or "").encode() for row in actual)


def test_ties_merge_leftmost_first_and_whole_tokens_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aaa": 256,
        b"aa": 257,
        b"xyz": 258,
    }
    actual = round_trip(
        spark, ["aaaa", "baaaaa", "xyz", "xyzx"], Vocabulary("tiny", ranks)
    )
    assert [row["ids"] for row in actual] == [
        [256, 97],
        [98, 256, 257],
        [258],
        list(b"xyzx"),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = make_dataframe(
        spark, [(None,), ([],), ([0, 10**6],), ([None],), ([0],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()] == [
        b"",
        b"",
        None,
        None,
        b"!",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary, expected_ids):
    # Deliberately corrupted: 0xFF is not valid UTF-8.
    corrupted_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert corrupted_df.select(encode("text", vocabulary)).first()[0] == expected_ids(
        "a\ufffdb"
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert round_trip(spark, [], vocabulary) == []


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary.load(f"{tmp_path}/ranks")
