"""From raw documents to token ids: quality, near duplicates, benchmark passages, secrets, and encoding.

Every stage takes a session, the documents that the stage before kept, and the corpus folder, which also holds
``labels`` and ``benchmark``. All stages but the last return exactly the columns that they were given, whatever
their names. Ids and all other columns may be null, texts of any length are processed whole, and a stage that gets
no rows returns none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.bpe import round_trip
from subferry.llm.decontamination import find_contamination
from subferry.llm.frames import (
    sanitize_text,
    read_corpus,
    restore_columns,
    stash_columns,
)
from subferry.llm.jaccard import SimilarityRule, drop_near_duplicates
from subferry.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from subferry.llm.secret_scan import redact_secrets
from subferry.llm.vocabulary import Vocabulary
from subferry.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and blank texts. Duplicates get the same result."""
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    scored_df = score_quality(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(docs, scored_df.filter(F.col("score") >= QUALITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest id in each cluster.

    Duplicate rows collapse to one. Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityRule(words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows, including duplicates, that share a word 10-gram with a benchmark item. Keep null/empty texts."""
    hits_df = find_contamination(
        stash_columns(docs, text=F.col("text")), read_corpus(spark, sf_dir, "benchmark")
    )
    return restore_columns(docs, hits_df.filter(F.size("hits") == 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present, keeping all rows. Null text gives a null text and count."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Null or empty text produces no token ids. Existing columns with these three names are overwritten.
    """
    encoded = round_trip("text", Vocabulary.load())
    output_columns = {
        "token_ids": encoded["ids"],
        "n_tokens": F.size(encoded["ids"]).cast("long"),
        "round_trip": encoded["decoded"] == sanitize_text("text").cast("binary"),
    }
    return docs.withColumns(output_columns).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
