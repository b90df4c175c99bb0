"""Tests for the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from subferry.llm.batches import TextBuffer, bounded_slices
from subferry.llm.sparse import overlap_counts
from subferry.llm.suffix_array import build_lcp_array, build_suffix_array
from subferry.llm.wu_manber import Matcher

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


@deterministic_settings
@given(st.lists(st.text("aaaaaaaaaaaab\x00é \n", max_size=60), max_size=6))
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    buffer = TextBuffer(pa.array(["skipped", *texts]).slice(1))
    starts, sizes, counts = buffer.words()
    actual = [
        buffer.bytes[start : start + size].tobytes()
        for start, size in zip(starts, sizes)
    ]
    assert actual == [word for text in texts for word in text.encode().split()]
    assert counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = buffer.hashes(starts, sizes).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_bounded_slices_cover_all_items_and_isolate_oversized_item():
    slices = list(bounded_slices(np.array([3, 3, 50, 0, 1, 5]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6)]


def test_overlap_counts_match_set_intersection_sizes():
    rng = np.random.default_rng(0)
    left, right = (
        [set(rng.zipf(1.2, rng.integers(60)).tolist()) for _ in range(num_rows)]
        for num_rows in (70, 50)
    )
    counts = overlap_counts(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    )
    assert counts.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@deterministic_settings
@given(
    st.lists(st.sampled_from(b"\x00aab\xff"), max_size=200).map(bytes),
    st.integers(1, 250),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_brute_force(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\x00") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        max(n for n in range(depth + 1) if left[:n] == right[:n])
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert (
        build_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


@deterministic_settings
@given(st.integers(1, 12), st.integers(2, 40), st.integers(0, 700), st.integers(0, 99))
def test_matcher_finds_all_occurrences(
    pattern_length, alphabet_size, text_length, seed
):
    rng = np.random.default_rng(seed)
    source = rng.integers(alphabet_size, size=720)
    text = source[:text_length]
    patterns = source[rng.integers(700, size=(20, 1)) + np.arange(pattern_length)]
    actual = [
        pair
        for starts, pattern_ids in Matcher(patterns).occurrences(text)
        for pair in zip(starts, pattern_ids)
    ]
    windows = [
        text[start : start + pattern_length].tolist() for start in range(text_length)
    ]
    pattern_list = patterns.tolist()
    assert sorted(actual) == [
        (start, n)
        for start, window in enumerate(windows)
        for n in range(20)
        if window == pattern_list[n]
    ]
