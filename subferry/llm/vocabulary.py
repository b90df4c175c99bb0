"""Load a published byte-level BPE vocabulary from its rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex used by GPT-2-style vocabularies to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ranks, which are also their ids. ``version`` is derived from the file and the pattern."""

    version: str
    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line, by default from the ``TOKENIZER_DIR`` directory.

        Only the submitting machine needs the file.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        content = file.read_bytes()
        fields = content.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{file} lacks a token for some single bytes")
        return cls(
            f"{file.stem}@{hashlib.sha256(content + pattern.encode()).hexdigest()[:12]}",
            ranks,
            pattern,
        )

    def tokens(self) -> pa.Table:
        """Return a table mapping each ``token`` id to its ``bytes``."""
        return pa.table(
            {
                "token": pa.array(self.ranks.values(), pa.int32()),
                "bytes": list(self.ranks),
            }
        )

    def merges(self) -> pa.Table:
        """Return the BPE merge table: every ``token`` and ``follower`` pair that concatenates to a ``merged`` token."""
        ranks = self.ranks
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = [
            pa.array([rule[i] for rule in merge_rules], pa.int32()) for i in range(3)
        ]
        return pa.table(columns, ["token", "follower", "merged"])
