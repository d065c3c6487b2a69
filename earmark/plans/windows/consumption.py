"""Allocate sales sequentially against the held quantities of commitment windows.

The stock available to a sale depends on earlier sales, so part of the allocation must run sequentially.
The steps below minimize that part while keeping the result exact. A *pool* is a set of windows with the
same match key whose date ranges overlap or are adjacent.

1. A window that shares no sale with another gets its balance from a running total of daily sales.
2. Sales for the remaining windows are replayed in order, as one sorted stream per non-skewed material.
3. For a skewed material, sales that match the same pools form a *queue*. A sale is pruned if earlier
   sales in its queue must have exhausted the pools, so the remaining sales are bounded by the held
   quantity. Pools that no remaining sale connects are independent and are replayed separately.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    LINE_QUANTITY_TYPE,
    QUANTITY_TYPE,
    clamp_non_negative,
)
from earmark.operators.graphs import connected_components
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import range_totals
from earmark.operators.ranges import (
    DAY,
    range_join,
    split_overlapping_ranges,
    sum_columns,
)
from earmark.operators.running import running_totals
from earmark.plans.report.matching import MATCH_KEY
from earmark.plans.windows import drawdown
from earmark.plans.windows.base import (
    get_sales_by_level,
    get_sold_lines,
    materialize_windows,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

# A material with more matched sales than this is treated as skewed.
SKEW_SALES_THRESHOLD = 100_000

_POOL_KEY = ["material", "pool"]
_QUEUE_KEY = ["material", "pools"]
_SALE_SORT_COLUMNS = ["doc_date", "s_ord_num", "plant", "track_code", "sold_to"]
_BALANCE_SCHEMA = (
    f"order_guid string, remaining_qty {LINE_QUANTITY_TYPE}, exhausted_date date"
)

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(drawdown)


def commitment_consumption(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    busy_sales: int = SKEW_SALES_THRESHOLD,
) -> DataFrame:
    """Allocate each sale to its matching windows, earliest end date first, and return each window's balance."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    stocked_windows = windows.where(F.col("held_qty") > 0)
    segments = materialize(_build_pool_segments(stocked_windows), "pools")
    stocked_windows = lookup_join(
        stocked_windows,
        segments.select(*MATCH_KEY, "start_date", "pool"),
        [*MATCH_KEY, "start_date"],
        "inner",
    )
    sales = materialize(
        _match_sales_to_pools(
            get_sales_by_level(get_sold_lines(warehouse), segments), segments, scope
        ),
        "sales",
    )

    stocked_windows = materialize(
        _with_shared_sales(materialize(stocked_windows, "holding"), sales), "contests"
    )
    uncontested = stocked_windows.where("shared_sales = 0")
    contested = stocked_windows.where("shared_sales > 0")
    # A sale that matches several pools is contested in all of them, so checking the first is sufficient.
    sales = sales.withColumns({"pool": F.col("pools")[0], DAY: F.col("doc_date")})
    contested_sales = materialize(
        range_join(
            sales,
            split_overlapping_ranges(contested, _POOL_KEY),
            _POOL_KEY,
            scope.as_of,
            "left_semi",
        ),
        "contested",
    )
    contested_balances = (
        _build_grouped_events(contested_sales, contested, busy_sales)
        .repartition("material", "group")
        .sortWithinPartitions(
            "material",
            "group",
            "doc_date",
            F.col("order_guid").isNull(),
            *_SALE_SORT_COLUMNS[1:],
        )
        .select(
            "material",
            "group",
            "pools",
            "doc_date",
            "quantity",
            "order_guid",
            "end_date",
        )
        .mapInPandas(drawdown.replay_partition, _BALANCE_SCHEMA)
    )
    balances = _compute_uncontested_balances(sales, uncontested, scope).unionByName(
        contested_balances
    )
    remaining_qty = F.coalesce("remaining_qty", "held_qty")
    return lookup_join(windows, balances, "order_guid").select(
        "order_guid",
        "material",
        "held_qty",
        (F.col("held_qty") - remaining_qty)
        .cast(LINE_QUANTITY_TYPE)
        .alias("consumed_qty"),
        remaining_qty.alias("remaining_qty"),
        "exhausted_date",
    )


def _with_shared_sales(windows: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``shared_sales``, the number of a window's sales that also match another window."""
    shared_sales = sales.where(F.col("range_count") > 1).select(
        "material",
        F.explode("pools").alias("pool"),
        F.col("doc_date").alias(DAY),
        F.lit(1).alias("shared_sales"),
    )
    return range_totals(
        windows, ["order_guid"], shared_sales, _POOL_KEY, ["shared_sales"]
    )


def _compute_uncontested_balances(
    sales: DataFrame, windows: DataFrame, scope: Scope
) -> DataFrame:
    daily_sales = sales.groupBy(*_POOL_KEY, DAY).agg(
        F.sum("quantity").alias("quantity")
    )
    held_qty = F.col("held_qty")
    cumulative_qty = F.col("so_far")
    return (
        range_join(
            daily_sales,
            windows.select(
                *_POOL_KEY, "order_guid", "start_date", "end_date", held_qty
            ),
            _POOL_KEY,
            scope.as_of,
        )
        .withColumn(
            "so_far",
            F.sum("quantity").over(Window.partitionBy("order_guid").orderBy(DAY)),
        )
        .groupBy("order_guid")
        .agg(
            clamp_non_negative(
                F.min(held_qty - cumulative_qty), LINE_QUANTITY_TYPE
            ).alias("remaining_qty"),
            F.min(F.when(cumulative_qty >= held_qty, F.col(DAY))).alias(
                "exhausted_date"
            ),
        )
    )


def _build_grouped_events(
    sales: DataFrame, windows: DataFrame, busy_sales: int
) -> DataFrame:
    """Union window start events with sales and assign each event a replay ``group`` within its material."""
    start_events = windows.select(
        "material",
        F.array("pool").alias("pools"),
        F.col("start_date").alias("doc_date"),
        F.col("held_qty").alias("quantity"),
        "order_guid",
        "end_date",
    )
    events = start_events.unionByName(sales, allowMissingColumns=True).withColumn(
        "group", F.lit(0)
    )
    skewed_keys = (
        sales.groupBy("material")
        .count()
        .where(F.col("count") > busy_sales)
        .select("material")
    )
    if skewed_keys.isEmpty():
        return events
    pruned_sales = materialize(
        _prune_sales_after_exhaustion(
            lookup_join(sales, skewed_keys, "material", "left_semi")
        ),
        "draws",
    )
    skewed_events = lookup_join(
        start_events, skewed_keys, "material", "left_semi"
    ).unionByName(pruned_sales, allowMissingColumns=True)
    return lookup_join(events, skewed_keys, "material", "left_anti").unionByName(
        _with_connected_component(skewed_events, pruned_sales)
    )


def _build_pool_segments(windows: DataFrame) -> DataFrame:
    """Split each match key's windows into disjoint date segments and add a pool ID scoped to the material."""
    segment_spec = Window.partitionBy(*MATCH_KEY).orderBy("start_date")
    follows_gap = F.datediff("start_date", F.lag("end_date").over(segment_spec)) > 1
    return (
        split_overlapping_ranges(windows, MATCH_KEY, ["held_qty"])
        .withColumn("follows_gap", follows_gap)
        .withColumn(
            "pool",
            F.concat_ws(
                ":",
                F.count_if("follows_gap").over(segment_spec),
                "sale_level_flag",
                "match_key",
            ),
        )
        .drop("follows_gap")
    )


def _match_sales_to_pools(
    sales: DataFrame, segments: DataFrame, scope: Scope
) -> DataFrame:
    """Return each matched sale with its pools, their open window count, and current and cumulative held quantity."""
    return (
        range_join(
            sales.where(F.col("cml_or_qty") > 0), segments, MATCH_KEY, scope.as_of
        )
        .groupBy("material", *_SALE_SORT_COLUMNS)
        .agg(
            F.max("cml_or_qty").cast(QUANTITY_TYPE).alias("quantity"),
            F.sort_array(F.collect_list("pool")).alias(
                "pools"
            ),  # at most one per level
            *sum_columns(["range_count", "held_qty", "begun_held_qty"]),
        )
    )


def _prune_sales_after_exhaustion(sales: DataFrame) -> DataFrame:
    """Drop sales whose pools would already be exhausted by earlier sales in their own queue alone."""
    running_demand = running_totals(
        sales, _QUEUE_KEY, _SALE_SORT_COLUMNS, wanted_qty=F.col("quantity")
    )

    # Unmet demand does not carry forward, so the available stock is the balance minus its running minimum.
    balance = F.col("begun_held_qty") - F.col("wanted_qty")
    queue_spec = Window.partitionBy(*_QUEUE_KEY).orderBy("doc_date")
    prior_days_spec = queue_spec.rowsBetween(Window.unboundedPreceding, -1)
    running_min = F.least(
        F.first("ended_qty").over(queue_spec), F.min("balance").over(prior_days_spec)
    )
    min_balances = (
        running_demand.groupBy(*_QUEUE_KEY, "doc_date")
        .agg(
            F.min(balance).alias("balance"),
            F.expr("min(begun_held_qty - held_qty) AS ended_qty"),
        )
        .select(*_QUEUE_KEY, "doc_date", running_min.alias("lowest"))
    )
    has_stock = balance + F.col("quantity") > F.col("lowest")
    return lookup_join(
        running_demand, min_balances, [*_QUEUE_KEY, "doc_date"], "inner", has_stock
    ).select(sales.columns)


def _with_connected_component(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the pool's connected component ID as ``group``. A hash collision only puts two groups in one task."""
    first_pool_hash = F.xxhash64("material", F.col("pools")[0])
    edges = sales.select(
        first_pool_hash.alias("a"), "material", F.explode("pools").alias("pool")
    )
    components = connected_components(
        edges.select("a", F.xxhash64("material", "pool").alias("b"))
    )
    labelled_events = lookup_join(
        events.withColumn("node", first_pool_hash), components, "node"
    )
    return labelled_events.select(
        *events.columns, F.coalesce("component", "node").alias("group")
    )
