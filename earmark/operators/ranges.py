"""Operators for dated events and date ranges that share a join key.

Events have a ``day``. Ranges have a ``start_date`` and an ``end_date``, both inclusive. These operators
avoid the per-key Cartesian product of ranges and events that a plain equi-join would evaluate.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.operators.repeated_keys import flag_candidate_keys

DAY = "day"
START = "start_date"
END = "end_date"

# Maximum range count for broadcasting per-key date bounds. At 16 bytes of data each, this is under 200 MB in memory.
MAX_BROADCAST_REACH = 3_000_000

# Below this multiple of MAX_BROADCAST_REACH, a key bitmap stays under 10% full and is broadcast instead.
_BITMAP_CAPACITY_FACTOR = 4

# Longer fingerprint lists cost more to search than they save, so their events skip the fingerprint filter.
MAX_LISTED_KEYS = 2048

_NUM_FINGERPRINTS = 1 << 14
_BUCKET_DAYS = 64


def range_join(
    events: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    horizon: date,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the ranges that contain its day.

    Both sides are bucketed by date and the bucket is added to the join key, so the cost scales with
    the number of matches. Days after ``horizon`` share one bucket, which keeps open-ended ranges
    cheap; the horizon never affects the result.
    """
    event_bucket, start_bucket, end_bucket = (
        day_bucket(F.least(name, F.lit(horizon))) for name in (DAY, START, END)
    )
    bucketed_ranges = ranges.filter(f"{START} <= {END}").withColumn(
        "_bucket", F.explode(F.sequence(start_bucket, end_bucket))
    )
    is_in_range = F.expr(f"{DAY} BETWEEN {START} AND {END}")
    # Spark's size estimate ignores rows added by explode, so force a sort-merge join to avoid an oversized broadcast.
    joined = lookup_join(
        events.withColumn("_bucket", event_bucket),
        bucketed_ranges.hint("merge"),
        [*keys, "_bucket"],
        how,
        is_in_range,
    )
    return joined.drop("_bucket")


def prefilter_events(
    events: DataFrame, ranges: DataFrame, keys: Sequence[str], *key_exprs: Column
) -> DataFrame:
    """Filter events ahead of downstream shuffles, keeping every event that may match a range.

    ``key_exprs`` supplies all keys but the first, and may be a generator that expands an event into several rows.

    The filter needs only a hash and two dates per key, so it can be broadcast even when the ranges
    are far too large. Larger inputs broadcast a bitmap of the keys alone. Beyond that size, each
    event is shuffled once, unexpanded, on its first key and checked against short fingerprints of the
    composite keys that share that first key. Spark splits any skewed partitions in that join.
    """
    key_hash = F.xxhash64(*keys)
    bound_aggs = F.min(START).alias("_from"), F.max(END).alias("_to")
    is_in_bounds = F.expr(f"{DAY} BETWEEN _from AND _to")
    range_count = ranges.count()
    if range_count <= MAX_BROADCAST_REACH:
        key_bounds = F.broadcast(
            ranges.groupBy(key_hash.alias("_reached")).agg(*bound_aggs)
        )
        return events.select("*", *key_exprs).join(
            key_bounds, (key_hash == F.col("_reached")) & is_in_bounds, "left_semi"
        )
    if range_count < MAX_BROADCAST_REACH * _BITMAP_CAPACITY_FACTOR:
        flagged = flag_candidate_keys(
            events.dropna(subset=DAY).select("*", *key_exprs),
            ranges.select(*keys),
            "_reached",
        )
        return flagged.filter("_reached").drop("_reached")

    fingerprint = F.pmod(key_hash, F.lit(_NUM_FINGERPRINTS)).cast("short")
    fingerprints = F.collect_set(fingerprint)
    key_bounds = ranges.groupBy(keys[0]).agg(
        *bound_aggs,
        F.when(F.size(fingerprints) <= MAX_LISTED_KEYS, fingerprints).alias("_known"),
    )
    joined = lookup_join(
        events,
        key_bounds.hint("merge"),
        keys[0],
        "inner",
        is_in_bounds,
        nulls_match=True,
    ).select("*", *key_exprs)
    return joined.filter(
        F.isnull("_known") | F.array_contains("_known", fingerprint)
    ).drop("_from", "_to", "_known")


def split_overlapping_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = (),
    merge_equal: bool = False,
) -> DataFrame:
    """Split each key's ranges into disjoint intervals, each with a constant set of active ranges.

    ``range_count`` is the number of active ranges, and each measure is summed over them. ``begun_<measure>``
    also includes ranges that have already ended. With ``merge_equal``, adjacent intervals with the same
    count and sums are merged. Each key has at most one row per day.
    """
    value_cols = ["range_count", *measures]
    boundaries_expr = (
        f"stack(2, {START}, 1, date_add({END}, 1), -1) AS ({DAY}, range_count)"
    )
    deltas = {
        name: F.expr(f"if(range_count > 0, {name}, -{name})") for name in measures
    }
    start_deltas = {
        f"begun_{name}": F.expr(f"if(range_count > 0, {name}, NULL)")
        for name in measures
    }
    daily_deltas = (
        ranges.filter(f"{START} <= {END}")
        .selectExpr(*keys, *measures, boundaries_expr)
        .withColumns(deltas | start_deltas)
        .groupBy(*keys, DAY)
        .agg(*sum_columns([*value_cols, *start_deltas]))
    )
    key_window = Window.partitionBy(*keys).orderBy(DAY)
    is_boundary = (
        F.expr(" OR ".join(f"{name} != 0" for name in value_cols))
        if merge_equal
        else F.lit(True)
    )
    return (
        daily_deltas.withColumns(
            {"_is_cut": is_boundary}
            | {
                name: F.sum(name).over(key_window)
                for name in [*value_cols, *start_deltas]
            }
        )
        .filter("_is_cut")
        .select(
            *keys,
            F.col(DAY).alias(START),
            F.date_sub(F.lead(DAY).over(key_window), 1).alias(END),
            *value_cols,
            *start_deltas,
        )
        .filter("range_count > 0")
    )


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def day_bucket(day: Column | str) -> Column:
    return F.floor(F.unix_date(day) / _BUCKET_DAYS)
