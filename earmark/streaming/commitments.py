"""Streaming jobs that report commitment errors and match commitments to early orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.joins import semi_join_keys, lookup_join
from earmark.plans.report.commitments import filter_commitments_in_scope
from earmark.plans.report.errors import ERROR_SOURCES, build_error_report
from earmark.plans.report.sales import get_accepted_lines
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.tables import AppendOnlyTable
from earmark.sources.warehouse import Warehouse
from earmark.streaming.arrivals import for_each_batch, replay

EARLY_ORDER_HOURS = 720

_EARLY_MICROS = EARLY_ORDER_HOURS * 3600 * 10**6
_JOIN_KEY = ["material", "sold_to"]
_PAIR_KEY = ["order_guid", "s_ord_num", "s_ord_item", *_JOIN_KEY]


def stream_commitment_errors(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay the commitments and write each missing account, unknown account and early discontinuation once."""
    return replay(flag_errors, Warehouse(spark, source, scope), ["commitments"])


def stream_early_orders(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replay commitments and order lines, joining each commitment to its account's orders in the next 30 days."""
    return replay(
        pair_early_orders,
        Warehouse(spark, source, scope),
        ["commitments", "order_lines"],
    )


def flag_errors(warehouse: Warehouse, output: str) -> DataFrame:
    """Run the error report on each micro-batch of commitments and append any new errors.

    Duplicates can arrive arbitrarily late, so deduplication uses the output table rather than streaming state.
    """
    warehouse.check(*ERROR_SOURCES)
    errors_table = AppendOnlyTable(warehouse.spark, f"{output}/commitment_errors")

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        batch_errors = materialize(
            build_error_report(warehouse.with_tables(commitments=batch)), "findings"
        )
        errors_table.merge(
            _exclude_existing_rows(batch_errors, errors_table), batch_label
        )

    for_each_batch(warehouse.table("commitments"), output, process_batch)
    return errors_table.read()


def pair_early_orders(warehouse: Warehouse, output: str) -> DataFrame:
    """Join the commitment and order line streams, allowing arbitrarily late or out-of-order data.

    Both inputs and the joined pairs are persisted in tables rather than in streaming state, so no watermark
    drops late rows and Spark can handle key skew in whichever batch it appears. Each batch reads back only
    the stored rows within 30 days of its own time range.
    """
    scope = warehouse.scope
    events_table = AppendOnlyTable(warehouse.spark, f"{output}/arrivals")
    pairs_table = AppendOnlyTable(warehouse.spark, f"{output}/early_orders")
    loaded_at_micros = F.unix_micros("loaded_at").alias("moment")
    commitments = filter_commitments_in_scope(
        warehouse.table("commitments"), scope, scope.account_reasons
    ).select(
        "order_guid",
        "material",
        F.col("account_number").alias("sold_to"),
        loaded_at_micros,
    )
    lines = get_accepted_lines(warehouse).select(
        "s_ord_num", "s_ord_item", *_JOIN_KEY, loaded_at_micros
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        events_table.merge(
            batch.distinct().withColumn("batch", F.lit(batch_label)), batch_label
        )
        all_events = events_table.read()
        is_new = F.col("batch") == batch_label
        new_events = all_events.filter(is_new)
        min_micros, max_micros = (
            value or 0
            for value in new_events.agg(F.min("moment"), F.max("moment")).first()
        )
        events_in_range = all_events.filter(
            F.col("moment").between(
                min_micros - _EARLY_MICROS, max_micros + _EARLY_MICROS
            )
        )
        pairs = materialize(
            _join_early_orders(new_events, events_in_range)
            .union(_join_early_orders(events_in_range.filter(~is_new), new_events))
            .distinct(),
            "pairs",
        )
        pairs_table.merge(_exclude_existing_rows(pairs, pairs_table), batch_label)

    for_each_batch(
        commitments.unionByName(lines, allowMissingColumns=True).dropna(
            subset=_JOIN_KEY
        ),
        output,
        process_batch,
    )
    return pairs_table.read()


def _join_early_orders(
    commitment_events: DataFrame, line_events: DataFrame
) -> DataFrame:
    """Range join on 30-day buckets, comparing each commitment only to lines in its own bucket and the next.

    A semi join first drops lines that have no commitment for their account and material.
    """
    bucket = F.floor(F.col("moment") / _EARLY_MICROS)
    commitments = commitment_events.filter("order_guid IS NOT NULL")
    bucketed_commitments = commitments.select(
        "order_guid",
        *_JOIN_KEY,
        F.col("moment").alias("promised"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    lines = semi_join_keys(
        line_events.filter("order_guid IS NULL").drop("order_guid"),
        commitments.select(_JOIN_KEY),
    )
    is_early = (F.col("moment") - F.col("promised")).between(0, _EARLY_MICROS)
    return lookup_join(
        lines.withColumn("slot", bucket),
        bucketed_commitments,
        [*_JOIN_KEY, "slot"],
        "inner",
        is_early,
    ).select(_PAIR_KEY)


def _exclude_existing_rows(df: DataFrame, table: AppendOnlyTable) -> DataFrame:
    """Return rows not already in the table, comparing only against stored rows for the same commitments."""
    if not table.exists():
        return df
    return lookup_join(
        df,
        table.read(df.select("order_guid")),
        df.columns,
        "left_anti",
        nulls_match=True,
    )
