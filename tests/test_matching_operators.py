"""Tests for wildcard matching, edit distance joins and connected components against brute-force results."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from subferry.operators import similarity
from subferry.operators.components import connected_components
from subferry.operators.similarity import (
    find_similar_pairs_between,
    find_similar_pairs_within,
)
from subferry.operators.wildcards import match_patterns
from subferry.session import changed_settings
from tests.support import (
    NO_BROADCAST_CONF,
    collect_as_dict,
    get_query_plan,
    collect_row_counts,
)


def _generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(characters)
        for length in range(max_length + 1)
        for characters in product(alphabet, repeat=length)
    ]


def _matches_pattern(pattern: str, name: str) -> bool:
    tokens = re.findall(r"\\.|.", pattern.lower(), re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return (
        "\\" not in tokens and re.fullmatch(regex, name.lower(), re.DOTALL) is not None
    )


def test_wildcard_results_match_brute_force(spark):
    names = [
        *_generate_all_strings("Eñ%\\\n", 2),
        "a.c",
        "abc",
        "Home Fibre 100 Plus",
        "HOME FIBRE 100 PLUS",
        "📶 5",
    ]
    patterns = [
        *_generate_all_strings("eÑ%_\\", 4),
        "a.c",
        "%fibre 100%",
        "home fibre _00 plus",
        "_ 5",
        "home fibre 100 plus",
    ]
    matches_df = match_patterns(
        spark.createDataFrame(
            [(pattern,) for pattern in [*patterns, None]], "pattern string"
        ),
        "pattern",
        spark.createDataFrame(enumerate([*names, None]), "id bigint, name string"),
    )
    expected_ids = {
        pattern: [n for n, name in enumerate(names) if _matches_pattern(pattern, name)]
        for pattern in patterns
    }
    assert collect_row_counts(matches_df) == Counter(
        (pattern, len(ids), min(ids)) for pattern, ids in expected_ids.items() if ids
    )
    assert "NestedLoop" not in get_query_plan(matches_df)
    assert not re.search(
        r"Condition : .*regexp_extract_all", get_query_plan(matches_df)
    ), "patterns are translated for every row"


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    patterns_df = spark.createDataFrame(
        [("%a" * 40 + "b",), ("%a" * 40,)], "pattern string"
    )
    names_df = spark.createDataFrame([(1, "b" + "a" * 200)], "id bigint, name string")
    assert collect_as_dict(
        match_patterns(patterns_df, "pattern", names_df), "pattern", "match_id"
    ) == {"%a" * 40: 1}


def _generate_misspellings(count: int) -> list[str]:
    rng = random.Random(3)
    texts = set(_generate_all_strings("añ", 3))
    while len(texts) < count:
        characters = list(
            rng.choice(
                ["maria", "maria dela cruz", "cooperative of the 📶 upper valley " * 3]
            )
        )
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "ñ"]
            )
        texts.add("".join(characters))
    return sorted(texts)


def _generate_similar_strings(count: int) -> list[str]:
    """Generate strings that differ only in a short suffix, so their initial signatures collide."""
    rng = random.Random(9)
    suffixes = {
        "".join(rng.choices("0123456789abcdef", k=rng.randrange(4, 7)))
        for _ in range(count)
    }
    return [f"tenant of market stall {suffix}" for suffix in suffixes]


def test_similar_pairs_within_blocks_match_brute_force_with_fewer_comparisons(
    spark, monkeypatch
):
    candidate_dfs = []
    original_verified = similarity._verified
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda pairs, *args: candidate_dfs.append(pairs)
        or original_verified(pairs, *args),
    )
    blocks = {
        "few": _generate_misspellings(40),
        "typos": _generate_misspellings(400),
        "crowd": _generate_similar_strings(1500),
    }
    blocks["overlapping start and end"] = [
        f"{'a' * 12}{middle}{'a' * 12}" for middle in _generate_all_strings("a📶", 7)
    ]
    df = spark.createDataFrame(
        [(name, text) for name in blocks for text in blocks[name]], ["block", "text"]
    )
    all_pairs_df = df.join(df.toDF("block", "other"), "block").filter("text < other")
    expected_df = all_pairs_df.withColumn(
        "distance", F.levenshtein("text", "other")
    ).filter("distance <= 2")

    pair_columns = [
        "block",
        F.least("text", "other"),
        F.greatest("text", "other"),
        "distance",
    ]
    assert collect_row_counts(
        find_similar_pairs_within(df, ["block"], "text", "other", 2), *pair_columns
    ) == collect_row_counts(expected_df, *pair_columns)
    assert candidate_dfs[0].filter("block = 'crowd'").count() < all_pairs_df.count() / 5


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_similar_pairs_between_tables_match_brute_force(spark, max_edits):
    left_df = spark.createDataFrame(
        [(text,) for text in _generate_misspellings(150)], "text string"
    )
    right_df = left_df.filter("hash(text) % 3 = 0").toDF("other")
    distance = F.levenshtein("text", "other")
    expected_df = left_df.join(right_df, distance <= max_edits).select("*", distance)
    assert collect_row_counts(
        find_similar_pairs_between(
            left_df, "text", right_df, "other", max_edits
        ).distinct()
    ) == collect_row_counts(expected_df)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    nodes = random.Random(5).sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:900]
    pairs = nodes[900:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ] * 2
    with changed_settings(spark, NO_BROADCAST_CONF):
        component_by_node = collect_as_dict(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
            "node",
            "component",
        )
    components = {
        frozenset(
            node for node in component_by_node if component_by_node[node] == component
        )
        for component in set(component_by_node.values())
    }
    assert components == set(
        map(frozenset, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )
