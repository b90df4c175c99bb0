"""Extract numeric features from lines of text without a language-specific dictionary."""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subferry.llm.batches import TextBuffer, changes, mix64, sizes_to_parent_indices

_BYTE_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _NON_ASCII = (
    range(7)
)
_BYTE_CLASS_CHARS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    whitespace,
    ".,;:?'\"()-",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASS_CHARS)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128,
    np.uint8,
)

FEATURE_COUNT = len(_BYTE_CLASSES) + 10


def _count_duplicate_hashes(
    group_ids: np.ndarray, hashes: np.ndarray, group_count: int
) -> np.ndarray:
    """Count the duplicate hashes in each group, excluding first occurrences."""
    keys = np.sort(group_ids << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(keys[~changes(keys)] >> 32, minlength=group_count)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature vector and byte length of each non-blank line, and the number of such lines per text.

    The features are the fraction of bytes in each class; the fractions of duplicate words, duplicate bigrams,
    consecutively repeated words, words ending in a symbol and short words; the line and mean word lengths; and
    whether the line starts in lowercase, ends with punctuation, and is duplicated within its text.
    """
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    is_non_empty = pc.binary_length(trimmed).to_numpy() > 0
    lines = TextBuffer(trimmed.filter(is_non_empty))
    text_indices = sizes_to_parent_indices(raw_lines.value_lengths().to_numpy())[
        is_non_empty
    ]
    line_sizes = np.diff(lines.offsets)
    byte_classes = _BYTE_TO_CLASS[lines.bytes]
    line_count = len(text_indices)
    class_counts = np.bincount(
        sizes_to_parent_indices(line_sizes) * len(_BYTE_CLASSES) + byte_classes,
        minlength=line_count * len(_BYTE_CLASSES),
    )

    word_starts, word_sizes, word_counts = lines.words()
    word_hashes = lines.hashes(word_starts, word_sizes)
    line_indices = sizes_to_parent_indices(word_counts)
    bigram_ends = np.flatnonzero(~changes(line_indices))
    word_feature_counts = (
        _count_duplicate_hashes(line_indices, word_hashes, line_count),
        _count_duplicate_hashes(
            line_indices[bigram_ends],
            mix64(word_hashes[bigram_ends - 1]) + word_hashes[bigram_ends],
            line_count,
        ),
        np.bincount(
            line_indices[bigram_ends],
            word_hashes[bigram_ends - 1] == word_hashes[bigram_ends],
            line_count,
        ),
        np.bincount(
            line_indices,
            byte_classes[word_starts + word_sizes - 1] == _SYMBOL,
            line_count,
        ),
        np.bincount(line_indices, word_sizes <= 3, line_count),
    )
    line_keys = lines.hashes(lines.offsets[:-1], line_sizes) + mix64(
        text_indices.view(np.uint64)
    )
    _, inverse_indices, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    features = np.column_stack(
        [
            class_counts.reshape(line_count, len(_BYTE_CLASSES)) / line_sizes[:, None],
            *(counts / word_counts for counts in word_feature_counts),
            np.log1p(word_counts),
            np.log1p(line_sizes / word_counts),
            byte_classes[lines.offsets[:-1]] == _LOWER,
            byte_classes[lines.offsets[1:] - 1] == _PUNCTUATION,
            occurrences[inverse_indices] > 1,
        ]
    )
    return features, line_sizes, np.bincount(text_indices, minlength=len(texts))
