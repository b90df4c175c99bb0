"""Similarity fingerprints for finding texts that would compress well together.

Each text is parsed into its Lempel-Ziv dictionary, and the smallest phrase hashes form a bottom-k MinHash signature.
Based on Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (KDD 2017).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from subferry.llm.batches import changes, list_array
from subferry.llm.frames import map_texts

SIGNATURE_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Build the Lempel-Ziv dictionary of a text by scanning left to right and adding each shortest unseen phrase."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signatures(size: int, texts: pa.Array) -> pa.Array:
    signatures = []
    for text in texts.to_pylist():
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, extract_lz_phrases(text))),
            np.uint32,
        ).view(np.int32)
        hashes.sort()
        signatures.append(hashes[changes(hashes)][:size])
    return list_array(
        np.array([len(signature) for signature in signatures]),
        np.concatenate(signatures),
    )


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full, untruncated text, in ascending order.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same one regardless of
    other columns. A null or empty text has an empty fingerprint, and empty input returns no rows.
    """
    return map_texts(
        text, partial(map, partial(_compute_signatures, size)), "array<int>"
    )


def likeness(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints of ``size``.

    The smallest hashes in the union are an unbiased sample of both dictionaries, and cover every phrase if there
    are at most ``size``. Two empty texts have similarity 1.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared_count = F.size(F.array_intersect(F.array_intersect(left, right), sample))
    return F.coalesce(F.try_divide(shared_count, F.size(sample)), F.lit(1.0))
