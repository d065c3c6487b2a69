"""Equi-joins that stay eligible for skew-join optimisation, with broadcast hints based on actual row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to broadcast, at one hash per key.
MAX_BROADCAST_KEYS = 3_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named join keys and an optional ``where`` condition.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Aggregating by the
    key immediately before or after the join silently disables this. Adding a hash of the keys to the
    join condition gives the join its own partitioning, so both requirements are met.

    Without a caller hint, Spark broadcasts ``lookup_df`` only below the session's broadcast threshold.
    The result keeps the key columns of ``df``, so ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # The hash is shuffled with every row and does not compress, so truncate it to two bytes.
    hash_col = unique_column_name(df, "_key_hash")
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 48)
    right_aliases = {
        key: unique_column_name(df, f"_other_{key}") for key in [hash_col, *keys]
    }
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        F.expr(
            " AND ".join(
                f"{key} {equality_op} {alias}" for key, alias in right_aliases.items()
            )
        )
    ]
    if where is not None:
        conditions.append(where)
    right_df = lookup_df.withColumn(hash_col, key_hash).withColumnsRenamed(
        right_aliases
    )
    return (
        df.withColumn(hash_col, key_hash)
        .join(right_df, conditions, how)
        .drop(hash_col, *right_aliases.values())
    )


def broadcast_if(should_broadcast: bool, df: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based on the caller's row count, overriding Spark's size estimate."""
    return df.hint("broadcast" if should_broadcast else "merge")


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, filtering before the shuffle if the keys can be broadcast."""
    key_hash = F.xxhash64(*keys_df.columns)
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        hash_col = unique_column_name(df, "_wanted")
        df = df.join(
            F.broadcast(keys_df.select(key_hash.alias(hash_col))),
            key_hash == F.col(hash_col),
            "left_semi",
        )
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join even when ``df`` is small enough to broadcast.

    Whole-stage codegen fuses consecutive broadcast joins into one method. With wide rows, that method
    exceeds the JVM's 8,000-byte JIT compilation limit and runs several times slower.
    """
    return df.hint("merge")
