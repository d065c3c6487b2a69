"""Running totals and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join
from earmark.sources.scratch import materialize

_ALL = "_all"
_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add the running sum of each measure within its group, up to and including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    slices of roughly equal size, regardless of group boundaries. Each slice computes a local running
    sum and adds the total of the preceding slices as an offset. ``order_by`` must be unique within a
    group, ``group_by`` may be empty, null measures count as 0, and ``F.lit(1)`` gives the row number.
    """
    if not group_by:
        return running_totals(
            df.withColumn(_ALL, F.lit(True)), [_ALL], order_by, **measures
        ).drop(_ALL)

    increments = {
        name: F.coalesce(measure, F.lit(0)) for name, measure in measures.items()
    }
    # Range partition bounds are sampled, so materialize the result to give both passes the same slices.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {**increments, _SLICE: F.spark_partition_id()}
        ),
        "slices",
    )

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    offsets = (
        partitioned.groupBy(*group_by, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *group_by,
            _SLICE,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in measures
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )

    running_window = (
        Window.partitionBy(*group_by, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.coalesce(offset_cols[name], F.lit(0))
        for name in measures
    }
    # Safe to broadcast: only a slice's first group can start earlier, so there is at most one offset row per partition.
    with_offsets = lookup_join(
        partitioned, F.broadcast(offsets), [*group_by, _SLICE], nulls_match=True
    )
    return with_offsets.withColumns(totals).drop(_SLICE, *offset_cols.values())
