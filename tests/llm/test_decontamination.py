"""Tests for benchmark contamination detection against a brute-force sliding window search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from subferry.llm import decontamination
from subferry.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
    words,
)
from tests.support import get_query_plan

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_window_matches(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        for start in range(max(len(split(item)) - 9, bool(split(item)))):
            item_ids_by_ngram[split(item)[start : start + 10]].add(item_id)
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(tokens) - length + 1):
            if tokens[start : start + length] in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[tokens[start : start + length]]
    return len(tokens), hit_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "bytes_per_pass", [decontamination.BENCHMARK_BYTES_PER_PASS, 1000]
)
def test_hits_match_brute_force(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    rng = random.Random(5)
    passages = [
        words(rng, count) for count in (30, 25, 11, 10, 9, 4, 2, 40, 40, 40, 40, 40)
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[0],
        (100, items[0][1].title()),
        (None, "no id here"),
        (20, None),
        (21, "?!"),
        (22, "Solo"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "No id, here!",
        "solos solo_",
        " ".join(passages[3][:5]),
        " ".join(passages[3][5:]),
    ]
    for passage in passages:
        texts += [
            f"{prose(rng, 1)} {' - '.join(passage[:count])}\n{prose(rng, 1)}"
            for count in (9, 10, 99)
        ]
    texts += [" ".join(passages[2] + passages[10]), f"{prose(rng, 4000)} {items[1][1]}"]
    rows = [*enumerate(texts), (None, texts[-2]), (10, texts[10])]

    documents_df = with_conflicting_columns(
        make_dataframe(spark, rows), "hits", "found", "earlier"
    )
    actual = records(
        find_contamination(documents_df, make_dataframe(spark, items, BENCHMARK_SCHEMA))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        hit_positions = [
            position
            for span in row["hits"]
            for position in range(span["start"], span["stop"])
        ]
        assert (
            row["n_words"],
            set(hit_positions),
            row["items"],
        ) == brute_force_window_matches(row["text"], items)
        assert hit_positions == sorted(set(hit_positions))
    assert_conflicting_columns_preserved(actual)


def test_large_benchmark_materializes_only_hits_between_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 1000)
    original_materialize = decontamination.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    rng = random.Random(17)
    items = [(item_id, " ".join(words(rng, 20))) for item_id in range(20)]
    documents_df = make_dataframe(
        spark,
        enumerate(
            [" ".join(text for _, text in items), *(prose(rng) for _ in range(50))]
        ),
    )
    actual = records(
        find_contamination(
            documents_df, make_dataframe(spark, items, BENCHMARK_SCHEMA)
        ).filter("size(hits) > 0")
    )
    assert [(row["hits"], len(row["items"])) for row in actual] == [
        ([{"start": 0, "stop": 400}], 20)
    ]
    assert len(materialized_dfs) > 1 and all(df.count() == 1 for df in materialized_dfs)


def test_empty_benchmark_produces_no_hits_and_no_shuffle(spark):
    result_df = find_contamination(
        make_dataframe(spark, [(1, "some words")]),
        make_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert records(result_df) == [
        {"doc_id": 1, "text": "some words", "n_words": 2, "hits": [], "items": []}
    ]
    assert "Exchange" not in get_query_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert find_contamination(
        make_dataframe(spark, []),
        make_dataframe(spark, [(1, "item")], BENCHMARK_SCHEMA),
    ).isEmpty()
