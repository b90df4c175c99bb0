"""Remove long repeated byte strings from a corpus using sharded suffix arrays.

A *window* is a substring of the target length. Its *anchor* is a substring of the window selected by content alone
(a minimizer), so equal windows have equal anchors. This splits one corpus-sized suffix array into many small ones:

1. Windows with a unique anchor cannot repeat. The rest are extracted from their texts as *chunks* (``pieces``), so
   that every window is in exactly one chunk and all windows with the same anchor are in the same *shard*.
2. Identical chunks are deduplicated, so a passage is sorted once whether it has two copies or a billion.
3. Each task sorts the suffixes of a few shards. A window repeats if it is a common prefix of adjacent suffixes.

The boundary of a very common passage produces a different chunk in every document, which skews its shard. Skewed
shards are partitioned across many suffix arrays. Each partition finds its local repeats and emits its distinct
windows, which are then searched again with whole windows as anchors, so no shard can be skewed in the second pass.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    TextBuffer,
    changes,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    text_slices,
)
from subferry.llm.frames import (
    KEY,
    content_key,
    prefiltered_join,
    run_with_cleanup,
    stashed_column,
    read_corpus,
    restore_columns,
    stash_columns,
    stored,
)
from subferry.llm.postings import find_shared_entries
from subferry.llm.spans import covered_length, merged, slices_outside_spans, span
from subferry.llm.suffix_array import build_lcp_array, build_suffix_array

BYTES_PER_ARRAY = 1 << 18
CROWDED_SHARD_BYTES = 1 << 20
# Anchors with at most this many owners go to one owner's shard, so a long duplicated text yields few chunks.
_ANCHOR_FREQUENCY_THRESHOLD = 16
_WINDOWS_PER_CHUNK = 8192
_WINDOWS_PER_BATCH = 1 << 16

_KEY_SCHEMA = "key_high long, key_low int"
_SPAN_SCHEMA = f"{_KEY_SCHEMA}, start int, stop int"
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("owner", "i8"),
        *zip(KEY, ("i8", "i4")),
        ("start", "i4"),
        ("stop", "i4"),
    ]
)


def _find_minimizer_positions(packed_bytes: np.ndarray, choices: int) -> np.ndarray:
    """Return the leftmost position with the minimum hash in each sliding window of ``choices`` positions."""
    minima = packed_bytes * HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(packed_bytes), dtype=np.uint64
    )
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)


def _anchored_windows(
    texts: TextBuffer, first: int, stop: int, length: int, anchor: int
) -> np.ndarray:
    """Return stacked text indices, starts, stops and anchor hashes for windows starting in ``[first, stop)``."""
    num_candidates = length - anchor + 1
    positions = _find_minimizer_positions(
        texts.octets[first : stop + num_candidates - 1]
        & LOW_BYTE_MASKS[min(anchor, 8)],
        num_candidates,
    )
    is_start = changes(positions)
    boundaries = np.concatenate([texts.offsets, texts.offsets - length + 1])
    is_start[boundaries[(boundaries >= first) & (boundaries < stop)] - first] = True
    starts = np.flatnonzero(is_start) + first
    stops = np.append(starts[1:], stop)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts + length <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    hashes = texts.hashes(
        positions[starts - first].astype(np.int64) + first, np.full(len(starts), anchor)
    ).view(np.int64)

    # Periodic text repeats the same anchor many times; two entries are enough to show that it is shared.
    is_new = changes(text_idx, hashes)
    keep_mask = is_new | np.roll(is_new, 1)
    return np.stack(
        [
            text_idx[keep_mask],
            starts[keep_mask],
            stops[np.roll(keep_mask, -1)],
            hashes[keep_mask],
        ]
    )


def _anchor_entries_for_batch(
    batch: pa.RecordBatch, length: int, anchor: int
) -> Iterator[np.ndarray]:
    texts = TextBuffer(batch["data"])
    num_windows = len(texts.bytes) - length + 1
    for first in range(0, num_windows, _WINDOWS_PER_BATCH):
        stop = min(first + _WINDOWS_PER_BATCH, num_windows)
        text_idx, starts, stops, hashes = _anchored_windows(
            texts, first, stop, length, anchor
        )
        starts = starts - texts.offsets[text_idx]
        stops = stops - texts.offsets[text_idx]
        key_high, key_low = (batch[name].to_numpy()[text_idx] for name in KEY)
        owner = mix64((key_high + starts // _WINDOWS_PER_CHUNK).view(np.uint64)).view(
            np.int64
        )
        yield np.rec.fromarrays(
            [hashes, owner, key_high, key_low, starts, stops], _ENTRY_DTYPE
        )


def _anchor_entries(
    length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield anchor entries. A text is split only if it is long and batched alone, so task retries are deterministic."""
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in text_slices(input_batch["data"])
    ):
        sub_batches = (
            batch[row_slice]
            for row_slice in text_slices(batch["data"], _WINDOWS_PER_BATCH)
        )
        if entries := [
            records
            for sub_batch in sub_batches
            for records in _anchor_entries_for_batch(sub_batch, length, anchor)
        ]:
            yield np.concatenate(entries)


def _extract_chunks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each run of consecutive windows in the same shard."""
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in text_slices(input_batch["data"])
    ):
        text_idx = sizes_to_parent_indices(batch["windows"].value_lengths().to_numpy())
        starts, stops, shards = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        is_run_start = changes(text_idx, shards) | (starts != np.roll(stops, 1))
        starts, stops = starts[is_run_start], stops[np.roll(is_run_start, -1)]
        chunk_counts = (stops - starts - 1) // _WINDOWS_PER_CHUNK + 1
        text_idx, shards = np.repeat(text_idx[is_run_start], chunk_counts), np.repeat(
            shards[is_run_start], chunk_counts
        )
        starts = np.repeat(starts, chunk_counts) + _WINDOWS_PER_CHUNK * concat_ranges(
            0, chunk_counts
        )
        stops = (
            np.minimum(np.repeat(stops, chunk_counts), starts + _WINDOWS_PER_CHUNK)
            + length
            - 1
        )
        texts = batch["data"].to_pylist()
        data = pa.array(
            [texts[i][start:stop] for i, start, stop in zip(text_idx, starts, stops)],
            pa.binary(),
        )
        keys = {name: batch[name].take(text_idx) for name in KEY}
        yield pa.record_batch(
            keys | {"offset": starts.astype(np.int32), "shard": shards, "data": data}
        )


def _classify_windows(pieces: TextBuffer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over start positions: repeated windows, and the first copy of each distinct window."""
    is_window, is_repeated = np.zeros((2, len(pieces.bytes)), bool)
    is_window[
        concat_ranges(pieces.offsets[:-1], np.diff(pieces.offsets) - length + 1)
    ] = True
    suffix_array = build_suffix_array(pieces.bytes, length)
    windows = suffix_array[is_window[suffix_array]]
    equals_next = build_lcp_array(pieces.bytes, windows, length) == length
    is_repeated[windows[1:][equals_next]] = True
    is_first = is_window & ~is_repeated
    is_repeated[windows[:-1][equals_next]] = True
    return is_repeated, is_first


def _marked_windows_to_spans(
    is_marked: np.ndarray, pieces: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and stop of the bytes covered by each run of marked windows."""
    marked = np.flatnonzero(is_marked)
    chunk_idx = np.searchsorted(pieces.offsets, marked, "right") - 1
    is_run_start = changes(chunk_idx, marked - np.arange(len(marked)))
    offsets = (marked - pieces.offsets[chunk_idx]).astype(np.int32)
    return (
        chunk_idx[is_run_start],
        offsets[is_run_start],
        offsets[np.roll(is_run_start, -1)] + length,
    )


def _build_span_table(
    pieces: pa.Table, chunk_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    return pa.table(
        {name: pieces[name].take(chunk_idx) for name in KEY}
        | {"start": starts, "stop": stops}
    )


def _search_shards(length: int, pieces: pa.Table) -> pa.Table:
    """Find repeated spans in the single-copy chunks of complete shards; duplicated chunks are already fully covered."""
    shards = pieces["shard"].to_numpy()
    pieces = pieces.filter(np.isin(shards, shards[pieces["copies"].to_numpy() == 1]))
    texts = TextBuffer(pieces["data"].combine_chunks())
    is_repeated, _ = _classify_windows(texts, length)
    is_single_copy = np.repeat(pieces["copies"].to_numpy() == 1, np.diff(texts.offsets))
    return _build_span_table(
        pieces, *_marked_windows_to_spans(is_repeated & is_single_copy, texts, length)
    )


def _search_skewed_partition(length: int, pieces: pa.Table) -> pa.Table:
    """Return a partition's repeated spans, plus spans with ``data`` that contain each distinct window once."""
    texts = TextBuffer(pieces["data"].combine_chunks())
    repeated, distinct = (
        _marked_windows_to_spans(is_marked, texts, length)
        for is_marked in _classify_windows(texts, length)
    )
    contents = pieces["data"].to_pylist()
    data = pa.array(
        [contents[i][start:stop] for i, start, stop in zip(*distinct)], pa.binary()
    )
    tables = [
        _build_span_table(pieces, *repeated),
        _build_span_table(pieces, *distinct).append_column("data", data),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _search_partitioned(
    pieces: DataFrame, size: int, partition_col: str, search_fn: Callable, schema: str
) -> DataFrame:
    """Hash-partition chunks totalling ``size`` bytes to keep each suffix array small, and search each partition."""

    def search_partition(partition: pa.Table) -> pa.Table:
        return search_fn(partition)

    partition_id = F.pmod(
        F.xxhash64(partition_col), ceil((size or 1) / BYTES_PER_ARRAY)
    )
    return (
        pieces.withColumn("array", partition_id)
        .groupBy("array")
        .applyInArrow(search_partition, schema)
    )


def _to_text_spans(
    chunks: DataFrame, chunk_key: dict[str, Column], spans: DataFrame
) -> DataFrame:
    """Convert chunk-relative spans to text-relative spans by joining on ``chunk_key`` and adding ``offset``."""
    joined = chunks.withColumns({"text": F.struct(*KEY)} | chunk_key).join(spans, KEY)
    return joined.select(
        "text.*",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _find_repeats_in_skewed_shards(
    crowd: DataFrame, size: int, length: int
) -> DataFrame:
    first_pass = stored(
        _search_partitioned(
            crowd,
            size,
            "key_high",
            partial(_search_skewed_partition, length),
            f"{_SPAN_SCHEMA}, data binary",
        )
    )
    candidates = first_pass.filter(F.col("data").isNotNull()).select(
        *KEY, F.col("start").alias("offset"), "data"
    )
    chunk_key = content_key(*KEY, "offset")
    cross_partition_spans = _find_repeated_spans(
        candidates.withColumns(chunk_key).drop("offset"), length, anchor=length
    )
    local_spans = first_pass.filter(F.col("data").isNull()).drop("data")
    return local_spans.union(
        stored(_to_text_spans(candidates, chunk_key, cross_partition_spans))
    )


def _find_repeats_in_chunks(pieces: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return the repeated spans of deduplicated chunks, keyed by each chunk's own ``KEY``."""
    spans = pieces.filter(F.col("copies") > 1).select(
        *KEY, F.lit(0).alias("start"), F.col("size").alias("stop")
    )
    shard_sizes = pieces.groupBy("shard").agg(F.sum("size").alias("size"))
    is_skewed = F.col("size") > CROWDED_SHARD_BYTES
    total_size, skewed_size = shard_sizes.agg(
        F.sum("size"), F.sum(F.when(is_skewed, F.col("size")))
    ).first()
    if skewed_size and anchor < length:
        skewed_shards = stored(shard_sizes.filter(is_skewed))
        spans = spans.union(
            _find_repeats_in_skewed_shards(
                pieces.join(skewed_shards, "shard", "left_semi"), skewed_size, length
            )
        )
        pieces = pieces.join(skewed_shards, "shard", "left_anti")
    return spans.union(
        _search_partitioned(
            pieces, total_size, "shard", partial(_search_shards, length), _SPAN_SCHEMA
        )
    )


def _find_repeated_spans(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows in rows of ``KEY`` and ``data``."""
    anchors = find_shared_entries(
        texts, partial(_anchor_entries, length, anchor), _ENTRY_DTYPE
    )
    shard = (
        F.when(F.col("holders") <= _ANCHOR_FREQUENCY_THRESHOLD, F.col("leader"))
        .otherwise(F.col("key"))
        .alias("shard")
    )
    windows = anchors.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop", shard))).alias("windows")
    )
    schema = f"{_KEY_SCHEMA}, offset int, shard long, data binary"
    chunks = stored(
        prefiltered_join(texts, stored(windows)).mapInArrow(
            partial(_extract_chunks, length), schema
        )
    )

    chunk_counts = chunks.groupBy("shard", "data").agg(F.count("*").alias("copies"))
    distinct_chunks = stored(
        chunk_counts.withColumns(content_key("data") | {"size": F.length("data")})
    )
    return _to_text_spans(
        chunks,
        content_key("data"),
        _find_repeats_in_chunks(distinct_chunks, length, anchor),
    )


def _text_to_bytes(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Add ``removed``, the maximal byte spans covered by repeated strings of ``length`` bytes, and ``kept``, the rest.

    A string is repeated if it also starts at another position in the UTF-8 bytes of any text, including its own.
    Every occurrence is removed, including the first. ``kept`` is binary because a span may split a character.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Long texts are not truncated.
    Duplicate rows count as repeats of each other, and ids may be null or duplicated. Other columns pass through,
    except existing ``removed`` and ``kept`` columns. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    keyed = stash_columns(documents, **content_key("doc_id", "text"))
    data = _text_to_bytes(stashed_column(documents, "text"))

    def find_spans_to_remove() -> DataFrame:
        repeated_spans = _find_repeated_spans(
            keyed.select(*KEY, data.alias("data")), length, anchor=ceil(length / 2)
        )
        return repeated_spans.groupBy(*KEY).agg(
            merged(F.collect_set(span(F.col("start"), F.col("stop")))).alias("runs")
        )

    with_spans = keyed.join(
        run_with_cleanup(documents.sparkSession, find_spans_to_remove), KEY, "left"
    )
    removed = F.coalesce("runs", F.array())
    kept = F.array_join(
        slices_outside_spans(data, removed).cast("array<string>"), ""
    ).cast("binary")
    return restore_columns(documents, with_spans, removed=removed, kept=kept)


def repeated_passage_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report per-document statistics on removing all repeated 200-byte strings from a corpus directory."""
    return remove_repeats(read_corpus(spark, corpus)).select(
        "doc_id",
        F.length(_text_to_bytes("text")).cast("long").alias("n_bytes"),
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
