"""Exact aggregation of dated events over date ranges, without quadratic cost on skewed keys.

Most keys have few ranges, so their events are joined to them directly. A *hot* key has so many
ranges that the join would cause excessive fan-out. Its events are pre-aggregated by day instead, and
each range total is derived from the running totals at its two boundaries. The running total has one
row per day, regardless of how many events and ranges the key has.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.joins import broadcast_if, lookup_join
from earmark.operators.ranges import DAY, END, START, day_bucket, sum_columns
from earmark.sources.scratch import materialize

LAST_DAY = "last_day"

# Maximum number of ranges an event is joined to. Plain sums are partially aggregated before the
# shuffle, so they tolerate more fan-out than a distinct count.
MAX_JOINED_FOR_SUMS = 128
MAX_JOINED_FOR_COUNTS = 32

# Maximum number of ranges to broadcast: about 50 MB including keys, dates and id.
MAX_BROADCAST_RANGES = 300_000


@dataclass(frozen=True)
class DistinctCount:
    """An exact count of the distinct non-null ``item`` values in a range, returned as column ``name``.

    ``unless`` names a boolean exclusion column. An item is excluded from a range if the flag is true
    for any of its events in that range, such as an event that has already been counted.
    """

    item: str
    name: str
    unless: str | None = None

    def aggregate(self) -> Column:
        """Build the count expression for one range. With ``unless``, the input must have one row per item."""
        if self.unless:
            return F.count(
                F.when(~F.col(self.unless).eqNullSafe(True), F.col(self.item))
            ).alias(self.name)
        return F.count_distinct(self.item).alias(self.name)


def range_totals(
    ranges: DataFrame,
    range_id: Sequence[str],
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    distinct: DistinctCount | None = None,
) -> DataFrame:
    """Add to each range the sum of each measure over events matching its key and dates, or 0 if there are none.

    ``last_day`` is the date of the latest matching event. Null keys and dates never match. The
    ``range_id`` columns must form a non-null unique key. ``ranges`` is read several times, so it
    should be materialized.
    """
    aggregator = _RangeAggregator(range_id, keys, measures, distinct)
    valid_ranges = (
        ranges.select(*dict.fromkeys([*range_id, *aggregator.span]))
        .dropna()
        .filter(f"{START} <= {END}")
    )
    key_counts = valid_ranges.groupBy(*keys).count()
    is_hot = F.col("count") > (
        MAX_JOINED_FOR_COUNTS if distinct else MAX_JOINED_FOR_SUMS
    )
    regular_range_count, hot_key_count = key_counts.select(
        F.sum(F.when(~is_hot, F.col("count"))), F.count_if(is_hot)
    ).first()
    can_broadcast_ranges = (regular_range_count or 0) <= MAX_BROADCAST_RANGES

    if not hot_key_count:
        totals = aggregator.by_join(
            broadcast_if(can_broadcast_ranges, valid_ranges), events
        )
    else:
        can_broadcast_keys = hot_key_count <= MAX_BROADCAST_RANGES
        hot_keys = broadcast_if(
            can_broadcast_keys, key_counts.filter(is_hot).drop("count")
        )
        if not can_broadcast_ranges:
            # Both strategies read the events, and at this scale recomputing them may repeat an upstream shuffle.
            events = materialize(
                events.select(*aggregator.grain, *measures),
                "events",
                compression="zstd",
            )
        hot_ranges, hot_events = (
            lookup_join(df, hot_keys, keys, "left_semi")
            for df in (valid_ranges, events.dropna(subset=DAY))
        )
        daily = materialize(
            hot_events.groupBy(aggregator.grain).agg(*sum_columns(measures)),
            "daily-events",
        )
        regular_ranges = broadcast_if(
            can_broadcast_ranges, lookup_join(valid_ranges, hot_keys, keys, "left_anti")
        )
        if can_broadcast_keys and not can_broadcast_ranges:
            # Drop hot-key events, which the join would sort in a single task per key without finding a match.
            events = lookup_join(events, hot_keys, keys, "left_anti")
        totals = aggregator.by_join(regular_ranges, events).unionByName(
            aggregator.by_running_totals(hot_ranges, daily)
        )

    zero_filled = (f"coalesce({name}, 0) AS {name}" for name in aggregator.names)
    return ranges.join(totals, list(range_id), "left").selectExpr(
        *ranges.columns, *zero_filled, LAST_DAY
    )


@dataclass(frozen=True)
class _RangeAggregator:
    """Join and running-total strategies for computing one row of totals per range that has events."""

    range_id: Sequence[str]
    keys: Sequence[str]
    measures: Sequence[str]
    distinct: DistinctCount | None

    @property
    def names(self) -> list[str]:
        return (
            [*self.measures, self.distinct.name]
            if self.distinct
            else list(self.measures)
        )

    @property
    def span(self) -> list[str]:
        return [*self.keys, START, END]

    @property
    def grain(self) -> list[str]:
        """The grouping columns to preserve when pre-aggregating events."""
        distinct_cols = (
            [self.distinct.item, self.distinct.unless] if self.distinct else []
        )
        return [*self.keys, DAY, *filter(None, distinct_cols)]

    def by_join(self, ranges: DataFrame, events: DataFrame) -> DataFrame:
        is_in_range = F.expr(f"{DAY} BETWEEN {START} AND {END}")
        count_aggs = [self.distinct.aggregate()] if self.distinct else []
        matches = lookup_join(
            events.select(*self.grain, *self.measures),
            ranges,
            self.keys,
            "inner",
            is_in_range,
        )
        if self.distinct and self.distinct.unless:
            # Aggregate per item first; subtracting two distinct counts would shuffle the matches twice.
            max_aggs = (F.max(name).alias(name) for name in (DAY, self.distinct.unless))
            matches = matches.groupBy(*self.range_id, self.distinct.item).agg(
                *sum_columns(self.measures), *max_aggs
            )
        return matches.groupBy(*self.range_id).agg(
            *sum_columns(self.measures), *count_aggs, F.max(DAY).alias(LAST_DAY)
        )

    def by_running_totals(self, ranges: DataFrame, daily: DataFrame) -> DataFrame:
        """Compute each range sum as the running total at its end minus the running total before its start.

        The distinct count is the items first seen by the end, minus those last seen before the start, minus
        the few that occur before and after the range but not within it. The first two are also running totals.
        """
        boundary_cols = {name: (name, name) for name in self.measures}
        if self.distinct:
            occurrences = materialize(self._sightings(daily), "sightings")
            partials = self._read_at_ends(
                ranges,
                occurrences,
                boundary_cols | {self.distinct.name: ("_first_seen", "_last_seen")},
            )
            partials = partials.unionByName(
                self._skipping_items(ranges, occurrences), allowMissingColumns=True
            )
        else:
            partials = self._read_at_ends(ranges, daily, boundary_cols)
        return partials.groupBy(*self.range_id).agg(
            *sum_columns(self.names), F.max(LAST_DAY).alias(LAST_DAY)
        )

    def _read_at_ends(
        self,
        ranges: DataFrame,
        daily: DataFrame,
        boundary_cols: Mapping[str, tuple[str, str]],
    ) -> DataFrame:
        """Return two rows per range: running totals at its end, and negated totals on the day before its start.

        ``boundary_cols`` maps each output total to the daily columns accumulated for those two rows.
        """
        boundaries = ranges.selectExpr(
            "*",
            f"stack(2, {END}, true, date_sub({START}, 1), false) AS ({DAY}, _is_end)",
        )
        cumulative_cols = sorted(
            {name for pair in boundary_cols.values() for name in pair}
        )
        running_window = Window.partitionBy(*self.keys).orderBy(DAY)
        cumulative_totals = (
            daily.withColumn(LAST_DAY, F.col(DAY))
            .unionByName(boundaries.select(*self.keys, DAY), allowMissingColumns=True)
            .groupBy(*self.keys, DAY)
            .agg(*sum_columns(cumulative_cols), F.max(LAST_DAY).alias(LAST_DAY))
            .withColumns(
                {name: F.sum(name).over(running_window) for name in cumulative_cols}
            )
            .withColumn(LAST_DAY, F.max(LAST_DAY).over(running_window))
        )
        return lookup_join(
            boundaries, cumulative_totals, [*self.keys, DAY], "inner"
        ).selectExpr(
            *self.range_id,
            *(
                f"if(_is_end, {end_col}, -{start_col}) AS {name}"
                for name, (end_col, start_col) in boundary_cols.items()
            ),
            f"if({LAST_DAY} >= {START}, {LAST_DAY}, NULL) AS {LAST_DAY}",
        )

    def _sightings(self, daily: DataFrame) -> DataFrame:
        """Aggregate measures and item counts by key, day and the day of the item's next occurrence."""
        item_col = self.distinct.item
        exclusion_col = self.distinct.unless
        weighted = daily.withColumn("_weight", F.lit(1))
        if exclusion_col:
            # Flagged events form a second set with weight -1, which subtracts their items from the overall count.
            all_events = weighted.groupBy(*self.keys, DAY, item_col, "_weight").agg(
                *sum_columns(self.measures)
            )
            exclusions = daily.filter(exclusion_col).select(
                *self.keys, DAY, item_col, F.lit(-1).alias("_weight")
            )
            weighted = all_events.unionByName(exclusions, allowMissingColumns=True)

        item_window = Window.partitionBy(*self.keys, item_col, "_weight").orderBy(DAY)
        weight = F.when(F.col(item_col).isNotNull(), F.col("_weight"))
        return (
            weighted.withColumns(
                {
                    "_is_first": F.lag(DAY).over(item_window).isNull(),
                    "_next_day": F.lead(DAY).over(item_window),
                }
            )
            .groupBy(*self.keys, DAY, "_next_day")
            .agg(
                *sum_columns(self.measures),
                F.sum(weight).alias("_seen"),
                F.sum(F.when(F.col("_is_first"), weight)).alias("_first_seen"),
                F.sum(F.when(F.col("_next_day").isNull(), weight)).alias("_last_seen"),
            )
        )

    def _skipping_items(self, ranges: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Return, per range, the negated count of items with a gap between occurrences that spans the whole range."""
        spans = (
            ranges.select(self.span).distinct().withColumn("_bucket", day_bucket(START))
        )
        buckets = F.explode(F.sequence(day_bucket(DAY), day_bucket("_next_day")))
        gaps = (
            occurrences.filter(F.datediff("_next_day", DAY) > 1)
            .withColumn("_bucket", buckets)
            .hint("merge")
        )
        adjustments = (
            lookup_join(
                spans,
                gaps,
                [*self.keys, "_bucket"],
                "inner",
                F.expr(f"{DAY} < {START} AND {END} < _next_day"),
            )
            .groupBy(self.span)
            .agg((-F.sum("_seen")).alias(self.distinct.name))
        )
        return lookup_join(ranges, adjustments, self.span, "inner").select(
            *self.range_id, self.distinct.name
        )
