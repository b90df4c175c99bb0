"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest

from subferry.llm import jaccard, postings
from subferry.llm.jaccard import SimilarityRule, drop_near_duplicates, jaccard_groups
from subferry.session import changed_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    edited,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
    words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    NON_DEFAULT_SESSION_CONF,
    get_query_plan,
    collect_row_counts,
)


def brute_force_pairs(rows: list[tuple], rule: SimilarityRule) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + rule.words])
                for start in range(max(len(tokens) - rule.words + 1, bool(tokens)))
            }
        )
    neighbors = [
        {
            n
            for n, right in enumerate(shingle_sets)
            if left & right
            and 100 * len(left & right) >= rule.percent * len(left | right)
        }
        for left in shingle_sets
    ]
    expected = Counter()
    for index, (doc_id, _) in enumerate(rows):
        visited = frontier = {index}
        while frontier := set().union(*(neighbors[n] for n in frontier)) - visited:
            visited = visited | frontier
        component_id = min(
            (rows[n][0] for n in visited if rows[n][0] is not None), default=None
        )
        expected[
            doc_id,
            len(shingle_sets[index]),
            component_id,
            len(neighbors[index] - {index}),
        ] += 1
    return expected


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = prose(rng, 6)
    passage = prose(rng, 3)
    long_text = prose(rng, 3000)
    chain_words = words(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "two words more",
        long_text,
        edited(rng, long_text, 200),
    ]
    texts += [
        base_text.upper(),
        *[base_text] * 60,
        *(edited(rng, base_text, rng.randrange(1, 5)) for _ in range(90)),
    ]
    texts += [f"{passage} {' '.join(words(rng, count))}" for count in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(10**12 - 7 * i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:9],
        (None, base_text),
        (None, "alone here"),
        (-5, "one id"),
        (-5, "for two texts"),
    ]


@pytest.mark.parametrize(
    ("rule", "is_cramped"),
    [(SimilarityRule(3, 90), False), (SimilarityRule(5, 80), True)],
)
def test_groups_and_link_counts_match_brute_force(spark, monkeypatch, rule, is_cramped):
    if is_cramped:
        monkeypatch.setattr(jaccard, "ROWS_PER_STRIPE", 8)
        monkeypatch.setattr(postings, "SAMPLED_SHARE", 0.5)
        monkeypatch.setattr(postings, "HEAVY_IN_SAMPLE", 10)
    rows = make_edge_case_corpus()
    documents_df = with_conflicting_columns(make_dataframe(spark, rows), "component_id")
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF if is_cramped else {}):
        with_link_counts, without_link_counts = (
            collect_row_counts(jaccard_groups(documents_df, rule, count_links))
            for count_links in (True, False)
        )
    assert with_link_counts == brute_force_pairs(rows, rule)
    assert without_link_counts == Counter(
        row[:3] for row in with_link_counts.elements()
    )


def test_row_linked_to_one_member_joins_large_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ROWS_PER_STRIPE", 4)
    shared_words = [f"core{i}" for i in range(100)]
    texts = [
        shared_words + [f"own{member}-{n}" for n in range(num_extra)]
        for member in range(60)
        for num_extra in (5, 16)
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    rule = SimilarityRule(1, 90)
    actual = collect_row_counts(jaccard_groups(make_dataframe(spark, rows), rule))
    assert actual == Counter(row[:3] for row in brute_force_pairs(rows, rule))
    assert {component_id for _, _, component_id in actual} == {0}


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "ROWS_PER_STRIPE", 20)
    original_multiplied = jaccard._multiplied
    matrix_row_counts = []

    def multiplied_spy(matrix, *args):
        matrix_row_counts.append(matrix.count())
        return original_multiplied(matrix, *args)

    monkeypatch.setattr(jaccard, "_multiplied", multiplied_spy)
    rng = random.Random(16)
    base_text = " ".join(words(rng, 200))
    passage = " ".join(words(rng, 80))
    texts = [f"{base_text} copy{i}" for i in range(600)]
    texts += [passage + "".join(f" own{i}-{n}" for n in range(15)) for i in range(600)]
    group_sizes = collect_row_counts(
        jaccard_groups(make_dataframe(spark, enumerate(texts)), SimilarityRule(3, 90)),
        "component_id",
    )
    assert group_sizes == Counter(
        {(0,): 600} | {(doc_id,): 1 for doc_id in range(600, 1200)}
    )
    assert matrix_row_counts[0] > 1000 and matrix_row_counts[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    rows = list(
        enumerate(
            [
                make_text("a", 100),
                make_text("a", 90),
                make_text("b", 100),
                make_text("b", 89),
            ]
        )
    )
    actual = collect_row_counts(
        jaccard_groups(make_dataframe(spark, rows), SimilarityRule(3, 90)),
        "doc_id",
        "component_id",
    )
    assert actual == Counter([(0, 0), (1, 0), (2, 2), (3, 3)])


def test_keeps_one_row_per_group_with_all_columns(spark):
    rng = random.Random(2)
    text, other_text = prose(rng, 9), prose(rng)
    rows = [
        (None, text),
        (4, text),
        (3, edited(rng, text, 1)),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    documents_df = with_conflicting_columns(make_dataframe(spark, rows))
    actual = records(drop_near_duplicates(documents_df))
    assert sorted(row["doc_id"] for row in actual) == [3, 7, 8, 9]
    assert list(actual[0]) == documents_df.columns
    assert_conflicting_columns_preserved(actual)


def test_identical_rows_are_deduplicated_before_shuffle(spark):
    documents_df = make_dataframe(
        spark, [(None, "the same few words")] * 3000 + [(1, "another text")]
    )
    with changed_settings(spark, NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(documents_df)
        plan_nodes = re.findall(
            r"^\(\d+\) (\w+)", get_query_plan(deduplicated_df), re.MULTILINE
        )
        assert collect_row_counts(deduplicated_df) == Counter(
            [(None, "the same few words"), (1, "another text")]
        )
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(make_dataframe(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityRule(percent=0)
