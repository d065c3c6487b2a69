"""Separate rows with duplicate keys from rows with unique keys without shuffling the rows."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.sources.scratch import materialize

HASHES_PER_TASK = 500_000

# Caps the bitmap at about two million 64-bit words, regardless of the number of duplicate keys.
WORD_INDEX_BITS = 21


class DuplicateKeyBitmap:
    """A bitmap of the duplicate keys in ``keys``. Building it shuffles only one hash per row."""

    def __init__(self, keys: DataFrame):
        # Size partitions by row count: hashes are so small that sizing by bytes would put millions in each.
        num_partitions = max(
            ceil(keys.count() / HASHES_PER_TASK),
            keys.sparkSession.sparkContext.defaultParallelism,
        )
        hashes_df = keys.select(F.xxhash64(*keys.columns).alias("hash")).repartition(
            num_partitions, "hash"
        )
        word_index, bit_mask = _bitmap_position(F.col("hash"))
        duplicate_hashes_df = hashes_df.groupBy("hash").count().filter("count > 1")
        bitmap_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(bitmap_df, "repeated-keys"))

    def split(
        self, df: DataFrame, *key_cols: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with guaranteed unique keys and candidate duplicates.

        The candidates include every row with a duplicate key and may include false positives.
        """
        word_index, bit_mask = _bitmap_position(F.xxhash64(*key_cols))
        is_candidate = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(self._words, is_candidate, "left_anti"), df.join(
            self._words, is_candidate, "left_semi"
        )


def flag_candidate_keys(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows that may match a row of ``keys`` on all its columns.

    The keys are broadcast as a bitmap of bounded size. There are no false negatives, but the false positive
    rate increases with the number of keys.
    """
    word_index, bit_mask = _bitmap_position(F.xxhash64(*keys.columns))
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    return joined_df.withColumn(
        flag_col, bit_mask.bitwiseAND(F.col("_bits")).eqNullSafe(bit_mask)
    ).drop("_word", "_bits")


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 64 - WORD_INDEX_BITS), bit_mask
