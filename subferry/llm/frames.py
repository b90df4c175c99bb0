"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.batches import SLICE_BYTES, text_slices
from subferry.operators.sampling import get_input_sizes, get_shuffle_partitions
from subferry.session import changed_settings
from subferry.sources.scratch import materialize, create_scratch_folder, scratch_scope

KEY = ["key_high", "key_low"]
# Maximum number of 64-bit words in a bitmap filter, so that it can be broadcast regardless of the key count.
_BITMAP_FILTER_WORDS = 1 << 20
_INPUT_BYTES_PER_FILE = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def content_key(*columns: Column | str) -> dict[str, Column]:
    """Build the ``KEY`` columns: a 96-bit content hash that identifies rows even if ids are null or duplicated."""
    return dict(zip(KEY, (F.xxhash64(*columns), F.hash(*columns))))


def prefilter_by_keys(texts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Filter ``texts_df`` with a broadcast bitmap of the keys in ``lookup_df``, without shuffling the texts.

    Every row with a matching key is kept, but false positives are possible.
    """
    word_index = F.pmod(F.shiftright("key_high", 6), _BITMAP_FILTER_WORDS)
    bit_index = F.pmod("key_high", 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    join_condition = (word_index == F.col("_word")) & (
        F.bit_get("_bits", bit_index) == 1
    )
    return texts_df.join(F.broadcast(bitmap_df), join_condition, "left_semi")


def prefiltered_join(texts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on ``KEY`` after prefiltering ``texts_df``, so that rows rejected by the bitmap are not shuffled."""
    return prefilter_by_keys(texts_df, lookup_df).join(lookup_df, KEY)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    Text data fills the default 64 MB, and each batch is held several times in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value. ``func`` runs once per task, over null-free slices of bounded size."""
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[text_slice]
            for batch in batches
            for text_slice in text_slices(batch, slice_bytes)
        )

    return per_text(sanitize_text(text))


def stash_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns to ``df``, renaming its original columns by position to avoid name collisions."""
    stashed_names = (f"_own_{index}" for index in range(len(df.columns)))
    return df.select("*", *temp_columns.values()).toDF(*stashed_names, *temp_columns)


def stashed_column(df: DataFrame, name: str) -> Column:
    """Reference a column of ``df`` after ``stash_columns``. A temporary copy would shuffle the same data twice."""
    return F.col(f"_own_{[column.lower() for column in df.columns].index(name)}")


def restore_columns(
    original_df: DataFrame, stashed_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``stash_columns`` and append ``results``, which replace any ``original_df`` columns of the same name."""
    names = [
        name.lower() if name.lower() in results else name
        for name in original_df.columns
    ]
    names += [name for name in results if name not in names]
    # Rename after the select, or a result expression could resolve to a restored column instead of a temporary one.
    return stashed_df.select(
        *(results.get(name, f"_own_{index}") for index, name in enumerate(names))
    ).toDF(*names)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with small inputs to avoid writing one tiny file per shuffle partition."""
    spark = df.sparkSession
    input_sizes = get_input_sizes(df)
    num_files = max(
        spark.sparkContext.defaultParallelism, sum(input_sizes) // _INPUT_BYTES_PER_FILE
    )
    return (
        df.repartition(num_files)
        if input_sizes and 4 * num_files < get_shuffle_partitions(spark)
        else df
    )


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back."""
    return materialize(_compact_partitions(df))


def run_with_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run a pipeline that writes intermediate tables, keeping only its result in the shared scratch folder.

    Each step's shuffle files are deleted as soon as its table is written, since nothing reads them again.
    """
    _limit_arrow_batch_size(spark)
    path = f"{create_scratch_folder(spark, 'outcome')}/rows"
    with scratch_scope(), changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        result_df = pipeline()
        _compact_partitions(result_df).write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
