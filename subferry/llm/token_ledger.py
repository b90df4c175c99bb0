"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch of inserts, deletes and updates is aggregated to one row per group and added to them.
The cost of a commit depends only on the size of the batch and the totals; the corpus is never rescanned.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.bpe import encode
from subferry.llm.frames import sanitize_text
from subferry.llm.vocabulary import Vocabulary
from subferry.sources.files import SharedPath

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP_KEYS), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_bytes`` and ``n_tokens`` for each document.

    Long texts are not truncated, and null or empty text counts as a document with zero tokens. Duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        *("doc_id", "source", "lang"),
        F.lit(vocabulary.version).alias("tokenizer"),
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        F.size(encode("text", vocabulary)).cast("long").alias("n_tokens"),
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    amounts = (F.lit(1), F.col("n_bytes"), F.col("n_tokens"))
    return counts.select(
        *GROUP_KEYS,
        *(
            (sign * amount.cast("long")).alias(name)
            for name, amount in zip(MEASURES, amounts)
        ),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserting documents with these counts."""
    return _signed_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleting documents that were inserted with these counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for updating documents' counts, which may also move them to another group."""
    return deletion_deltas(before).union(inserted(after))


class TokenLedger:
    """Token totals stored in a shared directory. Batch ids are consecutive from 0, as in a streaming query.

    A commit writes the new totals to a separate snapshot directory, then creates ``commits/<batch_id>.json`` pointing
    to it. A batch is committed if and only if that file exists, so commits are atomic and idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _commit_file(self, batch_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/commits/{batch_id:010d}.json")

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._commit_file(batch_id).exists(),
        )

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of ``batch_id`` (default: latest). A null source or language is a valid group key."""
        batch_id = self.next_batch() - 1 if batch_id is None else batch_id
        if batch_id < 0:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._read(json.loads(self._commit_file(batch_id).read_text())["totals"])

    def _read(self, snapshot_path: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder}/{snapshot_path}"
        )

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply signed deltas to the totals unless ``batch_id`` is already committed; return whether it was new.

        Compatible with ``foreachBatch``. Null measures count as 0, empty batches are committed normally, and groups
        whose totals are all 0 are dropped. A batch that skips an id or makes a total negative raises ``ValueError``.
        """
        if self._commit_file(batch_id).exists():
            return False
        if batch_id != 0 and not self._commit_file(batch_id - 1).exists():
            raise ValueError(
                f"batch {self.next_batch()} must be committed before batch {batch_id}"
            )
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES)
        totals = (
            self.totals(batch_id - 1)
            .union(deltas.select(*GROUP_KEYS, *MEASURES))
            .groupBy(*GROUP_KEYS)
            .agg(*sums)
        )
        snapshot_path = f"totals/{batch_id}-{uuid.uuid4().hex}"
        totals.filter(F.greatest(*map(F.abs, MEASURES)) > 0).write.parquet(
            f"{self._folder}/{snapshot_path}"
        )
        if not self._read(snapshot_path).filter(F.least(*MEASURES) < 0).isEmpty():
            raise ValueError(f"batch {batch_id} deletes more than was inserted")
        try:
            self._commit_file(batch_id).create_text(
                json.dumps({"totals": snapshot_path})
            )
        except FileExistsError:
            return False
        return True
