"""Calibrate baseline predictions against observed outcomes in the same segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.joins import lookup_join


def calibrate(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column: each row's ``guess`` multiplied by the calibration factor of its ``segment``.

    Training rows also have an ``actual`` column. The factor that minimizes their total absolute error
    is the median of ``actual / guess``, weighted by ``guess``. The factor is shrunk toward 1, with each
    training example halving its distance to that median.
    """
    ratio = F.greatest(F.col("actual") / F.col("guess"), F.lit(0.0))
    # Log-scale buckets of 1% keep each segment's histogram small, even for large ratios. A ratio of 0 sorts first.
    bucket = F.round(F.log(ratio), 2).alias("step")
    by_segment = Window.partitionBy("segment")
    is_upper_half = 2 * F.sum("weight").over(by_segment.orderBy("step")) >= F.sum(
        "weight"
    ).over(by_segment)
    median = F.min("upper_ratio")
    shrinkage = F.pow(0.5, F.sum("examples"))
    factors = (
        training.filter(F.col("guess") > 0)
        .groupBy("segment", bucket)
        .agg(
            F.min(ratio).alias("ratio"),
            F.sum("guess").alias("weight"),
            F.count("*").alias("examples"),
        )
        .withColumn("upper_ratio", F.when(is_upper_half, F.col("ratio")))
        .groupBy("segment")
        .agg(F.round(median + shrinkage * (1 - median), 3).alias("factor"))
    )
    return lookup_join(df, factors, "segment").withColumn(
        "calibrated", F.col("guess") * F.coalesce("factor", F.lit(1.0))
    )
