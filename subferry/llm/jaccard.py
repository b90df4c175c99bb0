"""Detect near duplicates by the Jaccard similarity of word shingles, using a blocked sparse matrix product.

The matrix has one row per distinct shingle set and one column per shingle. Multiplying it by its transpose gives
all pairwise overlaps. Rows are linked if they meet the threshold, and only blocks that can contain a link are computed:

1. Prefix filtering: a row of size n shares at least ``percent`` % of n columns with any linked row, so linked rows
   overlap in a short prefix of their rarest columns (Bayardo, Ma and Srikant, WWW 2007). Most rows share no prefix
   column and are pruned.
2. Blocking: the remaining rows are assigned to the block of each prefix column's leader (a representative row).
   A large block is partitioned into stripes, and each pair of stripes forms a tile of bounded size.
3. Verification: a task multiplies the two stripes of a tile and discards pairs whose overlap is below the minimum
   for their sizes. It emits one record per row, never one per pair.
4. Skew handling: in a large block, all stripes are first compared with a single stripe. Rows connected by that pass
   need no comparison with each other, so the cost of a near-duplicate group is linear in its size. Only the
   remaining rows are compared with all others, and only if enough of their columns occur in any other row: sharing
   a common passage is not enough.

Shingles and sets are identified by 64-bit hashes. The result is exact except for hash collisions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from subferry.llm.batches import (
    TextBuffer,
    bounded_slices,
    changes,
    list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    text_slices,
)
from subferry.llm.frames import (
    KEY,
    sanitize_text,
    content_key,
    map_texts,
    run_with_cleanup,
    read_corpus,
    restore_columns,
    stash_columns,
    prefilter_by_keys,
    stored,
)
from subferry.llm.postings import find_shared_entries
from subferry.llm.sparse import overlap_counts

ROWS_PER_STRIPE = 1024
SHINGLES_PER_STRIPE = 500_000
# Select each prefix from about this many times its length in candidate columns, to avoid counting the other columns.
_INITIAL_PREFIX_FACTOR = 3
_FULL_PREFIX_FACTOR = 100

_ENTRY_DTYPE = np.dtype([("key", "i8"), ("owner", "i8"), ("spare", "i4")])
_ShingleSets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityRule:
    """Links documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``percent`` %."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be positive, and percent above 0 and at most 100"
            )


def _shingle_sets(width: int, texts: pa.Array) -> _ShingleSets:
    """Return each text's shingle set size and its distinct shingle hashes in ascending order."""
    lowercased = TextBuffer(pc.ascii_lower(texts))
    starts, lengths, word_counts = lowercased.words()
    word_hashes = np.pad(lowercased.hashes(starts, lengths), (0, width))
    word_offsets = sizes_to_offsets(word_counts)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    text_ends = np.repeat(word_offsets[1:], counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        shingles = mix64(
            shingles
            + word_hashes[shingle_starts + offset]
            * (shingle_starts + offset < text_ends)
        )
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    text_indices = sizes_to_parent_indices(counts)
    is_distinct = changes(text_indices, shingles)
    return (
        np.bincount(text_indices[is_distinct], minlength=len(texts)),
        shingles[is_distinct],
    )


def _hash_shingle_sets(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    cumulative_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(shingles))]
    )
    return np.diff(cumulative_sums[sizes_to_offsets(sizes)]).view(np.int64)


def _shingle_set_hash_and_size(width: int, texts: pa.Array) -> pa.Array:
    sizes, shingles = _shingle_sets(width, texts)
    return pa.StructArray.from_arrays(
        [_hash_shingle_sets(sizes, shingles), sizes], ["row", "size"]
    )


def _columns(width: int, texts: pa.Array) -> pa.Array:
    sizes, shingles = _shingle_sets(width, texts)
    return list_array(sizes, shingles.view(np.int64))


def _shingle_sets_from_texts(
    width: int, batch: pa.RecordBatch
) -> Iterator[_ShingleSets]:
    return (
        _shingle_sets(width, batch["text"][chunk])
        for chunk in text_slices(batch["text"])
    )


def _shingle_sets_from_rows(batch: pa.RecordBatch) -> Iterator[_ShingleSets]:
    sizes = batch["columns"].value_lengths().to_numpy().astype(np.int64)
    for chunk in bounded_slices(sizes, SHINGLES_PER_STRIPE):
        yield sizes[chunk], batch["columns"][chunk].flatten().to_numpy().view(np.uint64)


def _build_prefix_entries(
    percent: int, choice: int, sets_of: Callable, batches: Iterator
) -> Iterator[np.ndarray]:
    """Yield each row's candidate columns, about ``choice`` times its prefix length, with the excess count as ``spare``.

    All rows use the same column order: columns up to a fixed hash cutoff by frequency, then the rest by hash.
    """
    hash_cutoff = np.uint64(min(2**64 - 1, 2**64 * choice * (100 - percent) // 100))
    seen = set()
    for sizes, shingles in (
        shingle_sets for batch in batches for shingle_sets in sets_of(batch)
    ):
        unseen = {
            row_id: i
            for i, row_id in enumerate(_hash_shingle_sets(sizes, shingles).tolist())
            if row_id not in seen
        }
        seen.update(unseen)
        row_ids = np.array(list(unseen), np.int64)
        indices = np.array(list(unseen.values()), np.int64)
        prefix_sizes = np.minimum(sizes, sizes * (100 - percent) // 100 + 1)[indices]
        eligible_counts = np.bincount(
            sizes_to_parent_indices(sizes)[shingles <= hash_cutoff],
            minlength=len(sizes),
        )[indices]
        counts = np.maximum(prefix_sizes, eligible_counts)
        keys = shingles[concat_ranges(sizes_to_offsets(sizes)[indices], counts)].view(
            np.int64
        )
        yield np.rec.fromarrays(
            [
                keys,
                np.repeat(row_ids, counts),
                np.repeat(counts - prefix_sizes, counts),
            ],
            _ENTRY_DTYPE,
        )


def _find_shared_prefix_columns(
    df: DataFrame, sets_of: Callable, percent: int, choice: int
) -> GroupedData:
    """Group shared candidate prefix columns by row. A row with at most ``spare`` of them has no links."""
    entries = find_shared_entries(
        df,
        partial(_build_prefix_entries, percent, choice, sets_of),
        _ENTRY_DTYPE,
        once_per_owner=True,
    )
    return entries.groupBy(F.col("owner").alias("row"), "spare")


def _stripe_count(size: Column | str) -> Column:
    """Return an aggregate expression for the number of stripes needed for rows of the given sizes."""
    return F.ceil(
        F.greatest(F.count("*") / ROWS_PER_STRIPE, F.sum(size) / SHINGLES_PER_STRIPE)
    ).cast("int")


def _assign_candidate_blocks(
    documents: DataFrame, distinct_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the sorted ``blocks`` of every candidate row, each with its number of ``stripes``."""
    by_row = _find_shared_prefix_columns(
        documents.select("text"),
        partial(_shingle_sets_from_texts, rule.words),
        rule.percent,
        _INITIAL_PREFIX_FACTOR,
    )
    shared = by_row.agg(
        F.sort_array(F.collect_list(F.struct("holders", "leader"))).alias("shared")
    )
    prefix_size = F.greatest(F.size("shared") - F.col("spare"), F.lit(0))
    leaders = shared.select(
        "row",
        F.explode(F.array_distinct(F.slice("shared.leader", 1, prefix_size))).alias(
            "block"
        ),
    )
    assignments = stored(leaders.join(distinct_sets.select("row", "size"), "row"))

    block_stats = assignments.groupBy("block").agg(
        F.count("*").alias("rows"), _stripe_count("size").alias("stripes")
    )
    candidates = assignments.join(
        stored(block_stats.filter(F.col("rows") > 1)), "block"
    )
    return candidates.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("block", "stripes"))).alias("blocks")
    )


def _find_component_roots(
    names: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the id of the first row in each row's connected component, given edges as indices into ``names``."""
    roots = np.arange(len(names))
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return names[roots]


def _multiply_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Return each linked row of a tile with its component root within the tile and its number of linked documents."""
    tile = (
        tile.sort_by([("stripe", "ascending"), ("row", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    row_ids, copies, stripe_ids = (
        tile[name].to_numpy() for name in ("row", "copies", "stripe")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(stripe_ids == low)
    right = np.flatnonzero(stripe_ids == high)
    columns = tile["columns"]
    earlier_blocks = tile["earlier_blocks"]
    sizes = columns.value_lengths().to_numpy().astype(np.int64)

    overlaps = overlap_counts(columns.take(left), columns.take(right))
    is_linked = (100 + percent) * overlaps >= percent * np.add.outer(
        sizes[left], sizes[right]
    )
    # Count a pair that shares several blocks only in the first one.
    if is_linked.any() and len(earlier_blocks.flatten()):
        is_linked &= (
            overlap_counts(earlier_blocks.take(left), earlier_blocks.take(right)) == 0
        )
    left_matches, right_matches = np.nonzero(
        np.triu(is_linked, 1) if low == high else is_linked
    )
    src = left[left_matches]
    dst = right[right_matches]

    link_counts = np.bincount(src, copies[dst], len(row_ids)) + np.bincount(
        dst, copies[src], len(row_ids)
    )
    results = {
        "reached": _find_component_roots(row_ids, src, dst),
        "links": link_counts.astype(np.int64),
    }
    return pa.table(
        {name: tile[name] for name in ("block", "stripes", "row")} | results
    ).filter(link_counts > 0)


def _build_candidate_matrix(
    documents: DataFrame,
    distinct_sets: DataFrame,
    rule: SimilarityRule,
    count_links: bool,
) -> DataFrame:
    """Return each candidate row with its ``columns``, once per ``block`` that it is assigned to."""
    assignments = _assign_candidate_blocks(documents, distinct_sets, rule).join(
        distinct_sets, "row"
    )
    candidates = stored(assignments.select("row", "copies", "blocks", "first.*"))
    texts = (
        prefilter_by_keys(documents.select(*KEY, "text"), candidates)
        .dropDuplicates(KEY)
        .join(candidates, KEY)
    )
    columns = map_texts(
        "text", partial(map, partial(_columns, rule.words)), "array<long>"
    )
    matrix = stored(texts.select("row", "copies", "blocks", columns.alias("columns")))
    earlier_blocks = F.slice("blocks.block", 1, "place" if count_links else 0).alias(
        "earlier_blocks"
    )
    exploded = matrix.select("*", F.posexplode("blocks").alias("place", "own"))
    return exploded.select("own.*", earlier_blocks, "row", "copies", "columns")


def _stripe_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(count_col))


def _multiplied(
    matrix: DataFrame, stripe: Column, leading: Column, percent: int
) -> DataFrame:
    """Compare the first ``leading`` stripes of each block with all its ``stripes`` and return the linked rows."""

    def multiply(tile: pa.Table) -> pa.Table:
        return _multiply_tile(percent, tile)

    tile_count = F.when(stripe < leading, F.col("stripes")).otherwise(leading)
    replicated = matrix.withColumn("stripe", stripe).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), tile_count - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("stripe", "facing"), "high": F.greatest("stripe", "facing")}
    )
    schema = "block long, stripes int, row long, reached long, links long"
    return tiles.groupBy("block", "low", "high").applyInArrow(multiply, schema)


def _find_connecting_edges(matrix: DataFrame, percent: int) -> DataFrame:
    """Return the linked rows, skipping tiles whose rows are already known to be connected."""
    initial_edges = stored(
        _multiplied(matrix, _stripe_id("stripes"), F.lit(1), percent)
    )
    pending = matrix.filter(_stripe_id("stripes") > 0)
    if pending.isEmpty():
        return initial_edges
    large_block_edges = initial_edges.filter(F.col("stripes") > 1)
    hubs = stored(
        large_block_edges.groupBy("block").agg(
            F.mode("reached", deterministic=True).alias("reached")
        )
    )
    connected = large_block_edges.join(hubs, ["block", "reached"]).select(
        "block", "row", F.lit(True).alias("is_connected")
    )
    shared_counts = _find_shared_prefix_columns(
        pending.select("columns"), _shingle_sets_from_rows, percent, _FULL_PREFIX_FACTOR
    ).count()
    pending = pending.join(
        shared_counts.filter(F.col("count") > F.col("spare")), "row", "left_semi"
    )
    pending = stored(pending.join(connected, ["block", "row"], "left"))

    is_unconnected = F.col("is_connected").isNull()
    stripe_counts = stored(
        pending.filter(is_unconnected)
        .groupBy("block")
        .agg(_stripe_count(F.size("columns")).alias("loose"))
    )
    stripe = F.when(is_unconnected, _stripe_id("loose")).otherwise(
        F.col("loose") + _stripe_id("stripes") - 1
    )
    reassigned = pending.join(stripe_counts, "block").withColumns(
        {"stripe": stripe, "stripes": F.expr("loose + stripes - 1")}
    )
    return initial_edges.union(
        stored(_multiplied(reassigned, F.col("stripe"), F.col("loose"), percent))
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of (``row``, ``reached``) edges, using each one's smallest row id as ``group``.

    Each row is contracted into its smallest neighbour, and the remaining edges are processed recursively. Row ids
    are hashes, so chains shrink by a constant fraction per round, and the star graphs from tiles collapse in one.
    """
    edges = edges.filter(F.col("row") != F.col("reached")).select("row", "reached")
    if edges.isEmpty():
        return edges.toDF("row", "group")
    symmetric_edges = edges.union(edges.select("reached", "row"))
    min_neighbours = stored(
        symmetric_edges.groupBy("row").agg(
            F.min(F.least("row", "reached")).alias("lowest")
        )
    )
    labelled_edges = edges.join(min_neighbours, "row").join(
        min_neighbours.toDF("reached", "other_lowest"), "reached"
    )
    contracted_edges = stored(
        labelled_edges.select("lowest", "other_lowest")
        .toDF("row", "reached")
        .distinct()
    )
    components = min_neighbours.join(
        _find_components(contracted_edges).toDF("lowest", "group"), "lowest", "left"
    )
    return components.select("row", F.coalesce("group", "lowest").alias("group"))


def _document_sort_key() -> Column:
    """Return the sort key for documents within a group: ascending id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEY)


def _group_documents(
    documents: DataFrame, rule: SimilarityRule, count_links: bool = False
) -> DataFrame:
    """Return each document's ``KEY``, id, shingle count, number of links found and its group's ``first`` document."""
    keyed = documents.select("doc_id", sanitize_text("text").alias("text")).withColumns(
        content_key("doc_id", "text")
    )
    fingerprint = map_texts(
        "text",
        partial(map, partial(_shingle_set_hash_and_size, rule.words)),
        "row long, size long",
    )
    members = stored(
        keyed.select("doc_id", *KEY, fingerprint.alias("set")).select(
            "doc_id", *KEY, "set.*"
        )
    )
    aggregates = (
        F.max("size").alias("size"),
        F.count("*").alias("copies"),
        F.min(_document_sort_key()).alias("first"),
    )
    distinct_sets = stored(
        members.filter(F.col("size") > 0).groupBy("row").agg(*aggregates)
    )

    matrix = _build_candidate_matrix(keyed, distinct_sets, rule, count_links)
    if count_links:
        edges = stored(
            _multiplied(matrix, _stripe_id("stripes"), F.col("stripes"), rule.percent)
        )
    else:
        edges = _find_connecting_edges(matrix, rule.percent)
    link_counts = edges.groupBy("row").agg(F.sum("links").alias("links"))
    components = stored(
        _find_components(edges)
        .join(link_counts, "row")
        .join(distinct_sets.select("row", "first"), "row")
    )
    representatives = stored(
        components.groupBy("group").agg(F.min("first").alias("group_first"))
    )
    set_groups = distinct_sets.join(
        components.drop("first").join(representatives, "group"), "row", "left"
    ).select(
        "row",
        F.coalesce("group_first", "first").alias("first"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    return members.join(
        stored(set_groups.filter(F.col("links") > 0)), "row", "left"
    ).select(
        *("doc_id", *KEY),
        F.col("size").alias("n_shingles"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("first", _document_sort_key()).alias("first"),
    )


def jaccard_groups(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in the connected component) per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``rule.words`` words forms one
    shingle, and the similarity threshold is inclusive. ``count_links`` adds ``n_links``, the number of other rows
    that are directly linked; this requires comparing all pairs, even in large groups.

    Null, empty or blank texts have no shingles and no links. Duplicate rows count as copies of each other. Rows with
    null ids are included, and a component id is null only if no member has an id. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    grouped = run_with_cleanup(
        documents.sparkSession, partial(_group_documents, documents, rule, count_links)
    )
    result = grouped.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` component, preserving all columns.

    Texts without words have no links and are retained. Rows with the same id and text are deduplicated
    deterministically.
    """
    grouped = run_with_cleanup(
        documents.sparkSession, partial(_group_documents, documents, rule)
    )
    retained_keys = (
        grouped.filter(F.col("first") == _document_sort_key()).select(*KEY).distinct()
    )
    keyed = stash_columns(documents, **content_key("doc_id", sanitize_text("text")))
    row_num = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.xxhash64(F.struct("*").cast("string")))
    )
    # Each task deduplicates its rows before the shuffle. Avoid a semi join, which Spark would push ahead of that step.
    return restore_columns(
        documents,
        keyed.withColumn("repeat", row_num)
        .filter(F.col("repeat") == 1)
        .join(retained_keys, KEY),
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group the documents in a corpus directory at 90% Jaccard similarity over three-word shingles."""
    return jaccard_groups(
        read_corpus(spark, corpus), SimilarityRule(words=3, percent=90)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
