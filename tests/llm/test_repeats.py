"""Test repeated substring removal against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import pytest

from subferry.llm import postings, repeats
from subferry.llm.repeats import remove_repeats
from subferry.session import changed_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    edited,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import NON_DEFAULT_SESSION_CONF


def brute_force_repeats(
    texts: list[str | None], length: int
) -> dict[str | None, tuple[list[dict], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    expected = {}
    for text, data in zip(texts, encoded_texts):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask)
        ]
        expected[text] = spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
    return expected


def make_edge_case_corpus(length: int) -> list[tuple]:
    rng = random.Random(3)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))

    base = prose(rng, 8)
    passage = prose(rng, 3)
    long_text = prose(rng, 900)
    full_window = random_text(length)
    partial_window = random_text(length - 1)
    text_to_split = random_text(2 * length - 2)
    texts = [*EDGE_CASE_TEXTS, long_text, edited(rng, long_text, 300), *[base] * 30]
    texts += [edited(rng, base, 3) for _ in range(30)]
    texts += [f"{prose(rng, 2)} {passage} {prose(rng, 2)}" for _ in range(40)]
    texts += [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{partial_window}6",
        f"7{partial_window}8",
    ]
    texts += [text_to_split[: length - 1], text_to_split[length - 1 :], text_to_split]
    texts += [
        "y" * length,
        "z" * (length + 1),
        "x" * 20_000,
        random_text(300) + "on and " * 3000,
        random_text(length + 9) * 2,
    ]
    texts += [f"é{passage[::-1]}é", f"©{passage[::-1]}è"]
    rows = list(enumerate(texts))
    return [
        *rows,
        *[(900, random_text(500))] * 2,
        (None, random_text(500)),
        (None, base),
        (1, random_text(700)),
    ]


@pytest.mark.parametrize(
    ("length", "is_cramped"), [(200, False), (200, True), (13, False)]
)
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, length, is_cramped):
    if is_cramped:
        monkeypatch.setattr(repeats, "CROWDED_SHARD_BYTES", 2000)
        monkeypatch.setattr(repeats, "BYTES_PER_ARRAY", 20_000)
        monkeypatch.setattr(postings, "SAMPLED_SHARE", 0.5)
        monkeypatch.setattr(postings, "HEAVY_IN_SAMPLE", 10)
    rows = make_edge_case_corpus(length)
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF if is_cramped else {}):
        actual = records(
            remove_repeats(
                with_conflicting_columns(
                    make_dataframe(spark, rows), "kept", "Removed"
                ),
                length,
            )
        )
    expected = brute_force_repeats([text for _, text in rows], length)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert [
        row["doc_id"]
        for row in actual
        if (row["removed"], row["kept"]) != expected[row["text"]]
    ] == []
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert [
        row["kept"] for row in records(remove_repeats(make_dataframe(spark, rows)))
    ] == [text.encode() for _, text in rows]
