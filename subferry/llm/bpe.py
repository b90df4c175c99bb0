"""Byte-level BPE encoding and decoding, implemented in SQL on an in-memory DuckDB database in each Spark task.

Each task splits its texts into words and encodes each distinct word once. A recursive CTE keeps one row per token,
joins to the merge table, and merges each word's leftmost lowest-rank pair until no merges remain. Decoding uses an
ordered aggregation. Neither step requires a shuffle.
"""

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import (
    TextBuffer,
    bounded_slices,
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from subferry.llm.frames import map_texts, read_corpus
from subferry.llm.vocabulary import Vocabulary

# The query scans a word once per merge, so longer words use an equivalent heap-based implementation.
MAX_QUERY_WORD_BYTES = 256
# Each task clears its cache of encoded words once it exceeds this size.
MAX_CACHED_WORDS = 500_000
_ENCODE_BATCH_BYTES = 2 << 20
_ROWS_PER_QUERY = 1 << 17

_BPE_MERGE_SQL = """
WITH RECURSIVE merging AS (
    SELECT word, place, token, follower, false AS finished FROM letters
    UNION ALL
    SELECT word,
        CASE WHEN place > best_place THEN place - 1 ELSE place END,
        CASE WHEN place = best_place + 1 THEN best_token ELSE token END,
        CASE WHEN place = best_place - 1 THEN best_token ELSE follower END,
        best_place IS NULL
    FROM merging
    LEFT JOIN (
        SELECT word, min(merged) AS best_token, arg_min(place, merged::BIGINT * 65536 + place) AS best_place
        FROM merging JOIN merges USING (token, follower)
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT finished AND place IS DISTINCT FROM best_place
)
SELECT word, token FROM merging WHERE finished ORDER BY word, place
"""

_DECODE_SQL = """
SELECT CASE WHEN known IS NOT false THEN coalesce(content, ''::BLOB) END
FROM range(?) AS texts (text)
LEFT JOIN (
    SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS content, count(digits) = count(*) AS known
    FROM placed LEFT JOIN spellings USING (token)
    GROUP BY text
) AS decoded USING (text)
ORDER BY text
"""


def _connect():
    """Open an in-memory DuckDB connection limited to the task's single core, with disk spilling disabled."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


def _bpe_merge_with_heap(ranks: dict[bytes, int], word: bytes) -> list[int]:
    stops = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    pair_heap = []

    def push_pair(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < len(word)
            and (rank := ranks.get(word[start : stops[middle]])) is not None
        ):
            heapq.heappush(pair_heap, (rank, start, middle, stops[middle]))

    for position in range(len(word)):
        push_pair(position, position + 1)
    while pair_heap:
        _, start, middle, stop = heapq.heappop(pair_heap)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], starts[stop] = stop, 0, start
            push_pair(starts[start], start)
            push_pair(start, stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


class _Encoder:
    """Per-task BPE encoder that indexes words in first-seen order and caches their token ids."""

    def __init__(self, database, vocabulary: Vocabulary, merges: pa.Table):
        self._database = database
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()
        database.register("given_merges", merges)
        database.execute("CREATE TABLE merges AS FROM given_merges")

    def _forget(self) -> None:
        self._numbers, self._ids = defaultdict(count().__next__), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._ids) > MAX_CACHED_WORDS:
            self._forget()
        word_indices = [
            np.fromiter(map(self._numbers.__getitem__, self._split(text)), np.int32)
            for text in texts.to_pylist()
        ]
        new_words = [
            word.encode() for word in islice(self._numbers, len(self._ids), None)
        ]
        new_ids = (
            self._encode_words(new_words[chunk])
            for chunk in bounded_slices(list(map(len, new_words)), _ROWS_PER_QUERY)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(np.concatenate(word_indices))
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(list(map(len, word_indices)))), ids.values
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        query_indices, ids_by_index = [], {}
        for index, word in enumerate(words):
            if word in self._ranks:
                ids_by_index[index] = [self._ranks[word]]
            elif len(word) > MAX_QUERY_WORD_BYTES:
                ids_by_index[index] = _bpe_merge_with_heap(self._ranks, word)
            else:
                query_indices.append(index)
        merged_ids = self._contract(
            TextBuffer(pa.array([words[index] for index in query_indices], pa.binary()))
        )
        ids = pa.concat_arrays(
            [merged_ids, pa.array(ids_by_index.values(), merged_ids.type)]
        )
        return ids.take(np.argsort([*query_indices, *ids_by_index]))

    def _contract(self, words: TextBuffer) -> pa.Array:
        sizes = np.diff(words.offsets)
        tokens = self._byte_tokens[words.bytes]
        next_tokens = np.roll(tokens, -1)
        next_tokens[words.offsets[1:] - 1] = -1
        index_columns = {
            "word": sizes_to_parent_indices(sizes).astype(np.int32),
            "place": concat_ranges(0, sizes).astype(np.int32),
        }
        self._database.register(
            "letters",
            pa.table(index_columns | {"token": tokens, "follower": next_tokens}),
        )
        merged = self._database.sql(_BPE_MERGE_SQL).to_arrow_table()
        return list_array(
            np.bincount(merged["word"].to_numpy()), merged["token"].to_numpy()
        )


class _Decoder:
    """Per-task BPE decoder."""

    def __init__(self, database, tokens: pa.Table):
        self._database = database
        database.register("tokens", tokens)
        database.execute(
            "CREATE TABLE spellings AS SELECT token, hex(bytes) AS digits FROM tokens"
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded_arrays = [pa.array([], pa.binary())]
        for chunk in bounded_slices(sizes, _ROWS_PER_QUERY):
            index_columns = {
                "text": sizes_to_parent_indices(sizes[chunk]),
                "place": concat_ranges(0, sizes[chunk]).astype(np.int32),
            }
            self._database.register(
                "placed", pa.table(index_columns | {"token": id_lists[chunk].flatten()})
            )
            decoded_arrays += (
                self._database.sql(_DECODE_SQL, params=[len(sizes[chunk])])
                .to_arrow_table()
                .column(0)
                .chunks
            )
        return pa.concat_arrays(decoded_arrays)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids without truncation. Special-token markers are treated as ordinary text.

    Null or empty text produces no ids. Words already in the vocabulary skip merging, and ties between pairs are
    resolved leftmost first. The ids depend only on the text, so duplicate rows and other columns have no effect.
    An empty DataFrame produces no rows.
    """
    merges = vocabulary.merges()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            yield from map(_Encoder(database, vocabulary, merges).encode, batches)

    return map_texts(text, encode_batches, "array<int>", _ENCODE_BATCH_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns empty bytes for a null or empty list, and null if an id is null or unknown."""
    tokens = vocabulary.tokens()

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            yield from map(_Decoder(database, tokens).decode, batches)

    return decode_batches(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one Python process, returning a struct with the ``ids`` and ``decoded`` bytes.

    ``ids_sha256`` is the digest of the ids serialized as little-endian uint32, the format used in training shards.
    """
    merges = vocabulary.merges()
    tokens = vocabulary.tokens()

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            decoder = _Decoder(database, tokens)
            for ids in map(_Encoder(database, vocabulary, merges).encode, batches):
                digests = [
                    hashlib.sha256(id_list.values.to_numpy().astype("<u4")).hexdigest()
                    for id_list in ids
                ]
                yield pa.StructArray.from_arrays(
                    [ids, digests, decoder.decode(ids)],
                    ["ids", "ids_sha256", "decoded"],
                )

    return map_texts(
        text,
        round_trip_batches,
        "ids array<int>, ids_sha256 string, decoded binary",
        _ENCODE_BATCH_BYTES,
    )


def encoding_report(
    spark: SparkSession, corpus_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each corpus document using a BPE rank file, reporting token counts and SHA-256 digests."""
    encoded = round_trip("text", Vocabulary.load(ranks_path))
    return read_corpus(spark, corpus_dir).select(
        "doc_id",
        F.size(encoded["ids"]).cast("long").alias("n_tokens"),
        encoded["ids_sha256"].alias("ids_sha256"),
        F.sha2(encoded["decoded"], 256).alias("decoded_sha256"),
    )
