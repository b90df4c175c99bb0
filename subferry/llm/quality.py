"""Score document quality with a conditional random field that labels each line good or bad.

A line's label depends on its own features and those of adjacent lines, so a short heading passes within prose but
not within spam. The score is the expected fraction of a document's bytes that belong to good lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import (
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from subferry.llm.crf import LinearChainCRF
from subferry.llm.frames import map_texts, read_corpus
from subferry.llm.line_features import FEATURE_COUNT, extract_line_features

QUALITY_THRESHOLD = 0.3


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set excluded from training; false for a null id."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def _extract_training_features(max_lines: int, texts: pa.Array) -> pa.Array:
    features, _, line_counts = extract_line_features(texts)
    sample_sizes = np.minimum(line_counts, max_lines)
    middle_indices = concat_ranges(
        sizes_to_offsets(line_counts)[:-1] + (line_counts - sample_sizes) // 2,
        sample_sizes,
    )
    return list_array(
        sample_sizes * FEATURE_COUNT,
        features[middle_indices].astype(np.float32).ravel(),
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 40,
) -> LinearChainCRF:
    """Fit a model to the documents that are not held out and whose ``quality`` in ``labels`` is 0 or 1.

    Training uses a deterministic, id-based sample of at most ``max_documents`` documents and ``max_lines``
    consecutive lines from each. Lines inherit their document's label, and documents are concatenated in pairs so
    that the model also sees transitions between good and bad text. Conflicting labels resolve to 0. Without labels,
    every line scores 0.5.
    """
    train_labels = labels.filter(
        F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_col = map_texts(
        "text",
        partial(map, partial(_extract_training_features, max_lines)),
        "array<float>",
    ).alias("lines")
    # Apply the limit again, since duplicate ids can push the join result above max_documents.
    sample = (
        texts.select("doc_id", "quality", features_col)
        .orderBy(*hash_order, "lines")
        .limit(max_documents)
        .toArrow()
    )

    feature_lists = sample["lines"].combine_chunks()
    line_counts = feature_lists.value_lengths().to_numpy() // FEATURE_COUNT
    features = (
        feature_lists.flatten().to_numpy().reshape(-1, FEATURE_COUNT).astype(np.float64)
    )
    chain_lengths = np.bincount(sizes_to_parent_indices(line_counts) // 2)
    return LinearChainCRF.fit(
        features, chain_lengths, np.repeat(sample["quality"].to_numpy(), line_counts)
    )


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    features, line_sizes, line_counts = extract_line_features(texts)
    line_scores = model.marginals(features, line_counts)
    text_indices = sizes_to_parent_indices(line_counts)
    scores = np.bincount(
        text_indices, line_scores * line_sizes, len(texts)
    ) / np.maximum(np.bincount(text_indices, line_sizes, len(texts)), 1)
    return pa.StructArray.from_arrays(
        [scores, list_array(line_counts, line_scores.astype(np.float32))],
        ["score", "line_scores"],
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``line_scores``, the probability that each non-blank line is good.

    Scores depend only on the text, which is never truncated, so duplicate rows get the same score. Null, empty or
    blank texts score 0. Existing ``score`` and ``line_scores`` columns are overwritten, and all others are preserved.
    Empty input returns no rows.
    """
    scores = map_texts(
        "text",
        partial(map, partial(_score_texts, model)),
        "score double, line_scores array<float>",
    )
    return documents.withColumns(
        {"score": scores["score"], "line_scores": scores["line_scores"]}
    )


def quality_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Train on the labels in a corpus directory and score all its documents. The pass threshold is inclusive."""
    documents = read_corpus(spark, corpus)
    model = train_quality_model(documents, read_corpus(spark, corpus, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
