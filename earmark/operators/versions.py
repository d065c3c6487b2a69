"""Deduplication of versioned records to the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Return the record with the highest ``version_col`` for each key.

    Ties are broken by the highest remaining values in column order, with nulls lowest, so the result
    does not depend on row order or partitioning. Using an aggregation instead of a ranking window
    lets each task deduplicate its rows before the shuffle. ``aggregates`` defines columns that are
    computed over all of a key's rows instead of taken from the latest record.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, version_col, *aggregates)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(version_col, *value_cols)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "_latest.*", *aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )
