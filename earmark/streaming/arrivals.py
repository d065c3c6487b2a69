"""Helpers to stream from landing folders, replay historical data, and process all available micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.plans.windows.base import WINDOW_SOURCES, current_windows
from earmark.session import setting
from earmark.sources.files import HadoopFileSystem
from earmark.sources.schemas import SCHEMAS
from earmark.sources.scratch import create_scratch_folder, short_lived_scratch
from earmark.sources.tables import StoredTable
from earmark.sources.warehouse import Warehouse

Job = Callable[[Warehouse, str], DataFrame]

ARRIVAL_COLUMNS = {
    "order_lines": "loaded_at",
    "commitments": "loaded_at",
    "material_weeks": "week_of",
}
REPLAY_DELIVERIES = 3


def read_arrivals(
    warehouse: Warehouse, landing: str, tables: Sequence[str], batch_bytes: int = 0
) -> Warehouse:
    """Return the warehouse with each of ``tables`` replaced by a Parquet file stream from ``<landing>/<table>``.

    Related files, such as one snapshot, should be moved in as a single subfolder. A backlog is
    processed in micro-batches of about ``batch_bytes``, or in one batch if no limit is set. The delivery
    whose name sorts last is validated against the table's schema.
    """
    spark = warehouse.spark
    for name in tables:
        for delivery_path in HadoopFileSystem(spark).glob(f"{landing}/{name}/[^_.]*")[
            -1:
        ]:
            warehouse.with_tables(
                **{name: spark.read.parquet(delivery_path, recursiveFileLookup=True)}
            ).check(name)
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.options(recursiveFileLookup=True, **rate_limit_options)
    return warehouse.with_tables(
        **{
            name: reader.schema(SCHEMAS[name]).parquet(f"{landing}/{name}")
            for name in tables
        }
    )


def replay(
    job: Job,
    warehouse: Warehouse,
    tables: Sequence[str],
    num_deliveries: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Replay the tables as similarly sized deliveries, oldest first, resuming the job after each one."""
    warehouse.check(*tables)
    fs = HadoopFileSystem(warehouse.spark)
    folder = create_scratch_folder(warehouse.spark, "replay")
    for name in tables:
        df = warehouse.table(name)
        deliveries_df = df.withColumn(
            "delivery", _delivery_number(df, ARRIVAL_COLUMNS[name], num_deliveries)
        )
        # With more writers than deliveries, a task writes all partitions concurrently and avoids a sort and spill.
        with setting(
            warehouse.spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(num_deliveries + 1),
        ):
            deliveries_df.write.partitionBy("delivery").parquet(
                f"{folder}/waiting/{name}", compression="zstd"
            )
        # Write an empty file so that even an empty table triggers one micro-batch.
        df.filter(F.lit(False)).write.parquet(f"{folder}/landing/{name}")
    for delivery_id in range(num_deliveries):
        for name in tables:
            for delivery_path in fs.glob(
                f"{folder}/waiting/{name}/delivery={delivery_id}"
            ):
                fs.move(delivery_path, f"{folder}/landing/{name}/{delivery_id}")
        result = job(
            read_arrivals(warehouse, f"{folder}/landing", tables), f"{folder}/output"
        )
    return result


def get_or_create_window_snapshot(warehouse: Warehouse, output: str) -> DataFrame:
    """Return the window snapshot from the job's first run. The stored totals are only valid for that snapshot."""
    table = StoredTable(warehouse.spark, f"{output}/windows")
    if not table.exists():
        warehouse.check(*WINDOW_SOURCES)
        table.replace(current_windows(warehouse))
    return table.read()


def for_each_batch(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` with each new micro-batch and a label that is stable across retries."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    writer = stream.writeStream.foreachBatch(run_batch)
    writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def _delivery_number(df: DataFrame, arrival_col: str, num_deliveries: int) -> Column:
    """Assign rows to deliveries by arrival time quantile. Rows with the same timestamp share a delivery."""
    arrival_micros = F.unix_micros(F.col(arrival_col).cast("timestamp"))
    probabilities = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    (quantiles,) = df.select(
        F.percentile_approx(arrival_micros, probabilities, 100)
    ).first()
    return sum(
        (
            F.when(arrival_micros > boundary, 1).otherwise(0)
            for boundary in (quantiles or [])[:-1]
        ),
        F.lit(0),
    )
