"""Find duplicate hashed keys in a corpus where most keys are unique.

Entries are shuffled as packed NumPy records, which take a fraction of the space and time of Spark rows. Keys are
hash-partitioned into blocks of bounded size, and only entries with a shared key are returned as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from subferry.llm.batches import TextBuffer, changes, mix64, sizes_to_offsets, runs
from subferry.operators.sampling import get_shuffle_partitions

EntryExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

ENTRIES_PER_BLOCK = 500_000
SAMPLED_SHARE = 0.01
# Minimum sample count for a heavy (skewed) key. The most frequent ones, at 16 bytes each, are sent to every task.
HEAVY_IN_SAMPLE = 50
MAX_HEAVY_KEYS = 250_000
# Reported as ``holders`` for heavy keys, in place of an exact count.
HEAVY_KEY_SENTINEL = np.iinfo(np.int32).max


@dataclass(frozen=True)
class _PartitionPlan:
    """The partitioning scheme for entries: the number of blocks, the heavy keys and each heavy key's leader."""

    blocks: int
    heavy: pd.Index
    leaders: np.ndarray


def _plan_partitions(df: DataFrame, entries_of: EntryExtractor) -> _PartitionPlan:
    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in entries_of(batches):
            yield pa.record_batch({"key": entries["key"], "owner": entries["owner"]})

    sample = df.sample(SAMPLED_SHARE, seed=0).mapInArrow(
        extract_entries, "key long, owner long"
    )
    counts = sample.rollup("key").agg(
        F.count("*").alias("seen"), F.min("owner").alias("leader")
    )
    top_keys = (
        counts.where(F.col("seen") >= HEAVY_IN_SAMPLE)
        .orderBy(F.desc("seen"), "key")
        .limit(MAX_HEAVY_KEYS)
        .toArrow()
    )
    # The first row, if present, is the rollup's grand total.
    estimated_entries = sum(top_keys["seen"][:1].to_pylist()) / SAMPLED_SHARE
    heavy_keys = top_keys.drop_null()
    block_count = max(
        4 * get_shuffle_partitions(df.sparkSession),
        ceil(estimated_entries / ENTRIES_PER_BLOCK),
    )
    return _PartitionPlan(
        block_count,
        pd.Index(heavy_keys["key"].to_numpy()),
        heavy_keys["leader"].to_numpy(),
    )


def _pack_entries(
    entries_of: EntryExtractor,
    dealing: _PartitionPlan,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in entries_of(batches):
        salt = np.where(
            dealing.heavy.get_indexer(entries["key"]) >= 0, entries["owner"], 0
        )
        block_ids = (
            mix64((entries["key"] + salt).view(np.uint64)) % dealing.blocks
        ).astype(np.int32)
        order = np.argsort(block_ids)
        starts, sizes = runs(block_ids[order])
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(sizes * entries.itemsize), entries.take(order).tobytes()),
        )
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        yield pa.record_batch(
            {"block": block_ids[order[starts]], "entries": packed.cast(pa.binary())}
        )


def _find_shared_in_block(
    layout: np.dtype, dealing: _PartitionPlan, once_per_owner: bool, packed: pa.Array
) -> pa.Table:
    entries = TextBuffer(packed).bytes.view(layout)
    order = np.argsort(entries["key"])
    starts, sizes = runs(entries["key"][order])
    is_heavy = dealing.heavy.get_indexer(entries["key"][order[starts]]) >= 0
    entries = entries.take(order[np.repeat((sizes > 1) | is_heavy, sizes)])

    entries = entries.take(np.lexsort((entries["owner"], entries["key"])))
    if once_per_owner:
        entries = entries.compress(changes(entries["key"], entries["owner"]))
    starts, sizes = runs(entries["key"])
    key_counts = np.repeat(sizes.astype(np.int32), sizes)
    leaders = np.repeat(entries["owner"][starts], sizes)
    heavy_indices = dealing.heavy.get_indexer(entries["key"])
    key_counts[heavy_indices >= 0], leaders[heavy_indices >= 0] = (
        HEAVY_KEY_SENTINEL,
        dealing.leaders[heavy_indices[heavy_indices >= 0]],
    )
    columns = {name: entries[name] for name in layout.names} | {
        "holders": key_counts,
        "leader": leaders,
    }
    return pa.table({name: values[key_counts > 1] for name, values in columns.items()})


def find_shared_entries(
    df: DataFrame,
    entries_of: EntryExtractor,
    layout: np.dtype,
    once_per_owner: bool = False,
) -> DataFrame:
    """Return every entry whose ``key`` occurs more than once, with the key's count (``holders``) and ``leader``.

    ``entries_of`` converts a task's batches to records of dtype ``layout``, which has the 64-bit fields ``key`` and
    ``owner``. The leader is a representative owner of the key, identical across all its entries.

    Heavy keys are detected by sampling. They are salted across all blocks instead of counted, with ``holders`` set
    to ``HEAVY_KEY_SENTINEL``, so sampling affects partitioning but never causes a shared key to be missed.
    """
    plan = _plan_partitions(df, entries_of)
    find_shared = partial(_find_shared_in_block, layout, plan, once_per_owner)

    def count_block(block: pa.Table) -> pa.Table:
        return find_shared(block["entries"].combine_chunks())

    packed = df.mapInArrow(
        partial(_pack_entries, entries_of, plan), "block int, entries binary"
    )
    schema = from_arrow_schema(find_shared(pa.array([b""])).schema)
    return packed.groupBy("block").applyInArrow(count_block, schema)
