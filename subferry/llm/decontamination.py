"""Detect benchmark contamination in a corpus using multi-pattern search over word n-grams.

The benchmark items are broadcast to avoid shuffling the corpus. Benchmarks too large to broadcast are split into
shards of bounded size, and the corpus is scanned once per shard. Only the hits are kept between passes.
"""

from functools import partial, reduce
from math import ceil
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import (
    TextBuffer,
    changes,
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from subferry.llm.frames import (
    KEY,
    sanitize_text,
    content_key,
    map_texts,
    stashed_column,
    read_corpus,
    restore_columns,
    stash_columns,
)
from subferry.llm.spans import covered_length, merged
from subferry.llm.wu_manber import Matcher
from subferry.sources.scratch import materialize

# A shard's search tables, which Spark broadcasts, are about 15 times the size of its text.
BENCHMARK_BYTES_PER_PASS = 8 << 20
_SEARCH_BATCH_BYTES = 2 << 20

_IS_WORD_BYTE = np.array(
    [byte > 127 or chr(byte) in ascii_lowercase + digits for byte in range(256)]
)
_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: int, stop: int>>, items array<string>"
)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in the texts, and the word count of each text."""
    lowered = TextBuffer(pc.ascii_lower(texts))
    _, sizes, counts = lowered.words(_IS_WORD_BYTE)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(lowered.bytes[_IS_WORD_BYTE[lowered.bytes]]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers), counts


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


class _NgramIndex:
    """An inverted index from distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, ngrams: np.ndarray, items: np.ndarray):
        order = np.lexsort(ngrams.T)
        is_new = changes(*ngrams[order].T)
        self.matcher = Matcher(ngrams[order[is_new]])
        ngram_ids, self._items = _distinct_pairs(np.cumsum(is_new) - 1, items[order])
        self._offsets = sizes_to_offsets(np.bincount(ngram_ids))

    def items_in(self, text_ids: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Expand (text, n-gram) matches into a two-row array of text indices and benchmark item indices."""
        text_ids, ngram_ids = _distinct_pairs(text_ids, ngram_ids)
        sizes = self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]
        return np.stack(
            [
                np.repeat(text_ids, sizes),
                self._items[concat_ranges(self._offsets[ngram_ids], sizes)],
            ]
        )


class _BenchmarkShard:
    """Benchmark items indexed for search. Short items get separate tables to keep the Wu-Manber shifts long."""

    def __init__(self, items: pa.Table, width: int):
        words, counts = _tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._dictionary = encoded.dictionary
        self._ids = items["item"].combine_chunks()
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(counts, width)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, counts - length + 1, 0)
            starts = concat_ranges(sizes_to_offsets(counts)[:-1], ngram_counts)
            self._windows.append(
                _NgramIndex(
                    word_ids[starts[:, None] + np.arange(length)],
                    sizes_to_parent_indices(ngram_counts),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words, counts = _tokenize_words(texts)
        word_ids = pc.index_in(words, self._dictionary).fill_null(-1).to_numpy()
        text_ids = sizes_to_parent_indices(counts)
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros((2, 0), np.int64)]
        for ngram_index in self._windows:
            length = ngram_index.matcher.length
            for starts, ngram_ids in ngram_index.matcher.occurrences(word_ids):
                in_same_text = text_ids[starts] == text_ids[starts + length - 1]
                is_hit[starts[in_same_text, None] + np.arange(length)] = True
                text_item_pairs.append(
                    ngram_index.items_in(
                        text_ids[starts[in_same_text]], ngram_ids[in_same_text]
                    )
                )

        def group_by_text(parent_indices: np.ndarray, values: pa.Array) -> pa.Array:
            return list_array(np.bincount(parent_indices, minlength=len(texts)), values)

        hit_indices = np.flatnonzero(is_hit)
        is_start = changes(
            text_ids[hit_indices], hit_indices - np.arange(len(hit_indices))
        )
        positions = (
            hit_indices - sizes_to_offsets(counts)[text_ids[hit_indices]]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [positions[is_start], positions[np.roll(is_start, -1)] + 1],
            ["start", "stop"],
        )
        hit_text_ids, items = _distinct_pairs(*np.hstack(text_item_pairs))
        fields = [
            counts,
            group_by_text(text_ids[hit_indices[is_start]], spans),
            group_by_text(hit_text_ids, self._ids.take(items)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "hits", "items"])


def _materialize_hits(keyed_df: DataFrame, matches: Column) -> DataFrame:
    """Materialize the hits of one pass by ``KEY``. Writing eagerly keeps a process from holding several shards."""
    return materialize(
        keyed_df.select(*KEY, matches.alias("found")).filter(F.size("found.hits") > 0)
    )


def _merge_previous_hits(
    matches_df: DataFrame, previous_dfs: list[DataFrame]
) -> DataFrame:
    """Merge the hits and items of previous passes into the ``found`` column of ``matches_df``."""
    previous_df = (
        reduce(DataFrame.union, previous_dfs)
        .groupBy(*KEY)
        .agg(F.collect_set("found").alias("earlier"))
    )

    def concat_passes(field: str) -> Column:
        return F.concat(
            f"found.{field}", F.coalesce(F.flatten(f"earlier.{field}"), F.array())
        )

    matches = (
        F.col("found")
        .withField("hits", merged(concat_passes("hits")))
        .withField("items", concat_passes("items"))
    )
    return matches_df.join(materialize(previous_df), KEY, "left").withColumn(
        "found", matches
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hits`` (word spans that match benchmark n-grams) and ``items`` (the items they match).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``width``
    consecutive words of an item's ``text``, or all of them if it has fewer. ``items`` holds the distinct ``item_id``
    values as sorted strings; an n-gram shared by several items counts for each.

    In both tables, null and empty texts have no words and texts are never truncated. An item with a null id
    produces hits but is not listed. Duplicate items count once, and duplicate documents get the same result. Other
    columns pass through unless a result column has the same name. An empty benchmark produces no hits, and empty
    ``documents`` returns no rows.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        sanitize_text("text").alias("text"),
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item", "text")))
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / BENCHMARK_BYTES_PER_PASS)

    def search_shard(shard_id: int) -> Column:
        shard = _BenchmarkShard(
            items_df.filter(
                F.pmod(F.xxhash64("item", "text"), num_shards) == shard_id
            ).toArrow(),
            width,
        )
        return map_texts(
            stashed_column(documents, "text"),
            partial(map, shard.search),
            _MATCH_SCHEMA,
            _SEARCH_BATCH_BYTES,
        )

    # Hash all columns into the join key so that duplicate texts do not skew a single task.
    keyed_df = stash_columns(
        documents, **content_key("text", F.struct("*").cast("string"))
    )
    previous_dfs = [
        _materialize_hits(keyed_df, search_shard(shard_id))
        for shard_id in range(1, num_shards)
    ]
    matches_df = keyed_df.withColumn("found", search_shard(0))
    if previous_dfs:
        matches_df = _merge_previous_hits(matches_df, previous_dfs)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("found.items")))
    return restore_columns(
        documents,
        matches_df,
        n_words=F.col("found.n_words"),
        hits=F.col("found.hits"),
        items=item_ids,
    )


def contamination_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how much of each document in a corpus folder overlaps its benchmark, and with which items."""
    return find_contamination(
        read_corpus(spark, corpus), read_corpus(spark, corpus, "benchmark")
    ).select(
        *("doc_id", "n_words"),
        covered_length(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id::VARCHAR AS item, words, least(len(words), 10) AS width
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item, words[place:place + width - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
), widths AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM worded
), document_windows AS (
    SELECT doc_id, width, place,
        list(word) OVER (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
        AS passage
    FROM (SELECT doc_id, width, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM widths)
), found AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + len(passage)))))) AS n_hit,
        list_sort(list_distinct(list(item))) AS listed
    FROM document_windows JOIN item_windows USING (passage)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(listed), 0) AS n_items,
    sha256(coalesce(array_to_string(listed, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""
