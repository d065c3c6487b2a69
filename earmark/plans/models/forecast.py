"""Forecast monthly demand per material."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import last_month_end
from earmark.functions.decimals import total
from earmark.plans.demand.history import monthly_demand
from earmark.plans.models.calibration import calibrate
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

HORIZON_MONTHS = 3
LOOKBACK_MONTHS = 12

# Exponential decay factor: the weight of a month relative to the following month.
DECAY = 0.85


def material_demand_forecast(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Forecast each material's demand for the next three months, with a backtest against last quarter's actuals.

    An exponentially smoothed monthly level is calibrated on the quarter before the forecast origin,
    using materials with the same sales frequency. The forecast estimates the median rather than the
    mean, so it is 0 for a material that is more likely than not to have no sales.
    """
    # Forecast origins, in months before the last month end. Each forecast is calibrated on the preceding origin.
    origins = [0, HORIZON_MONTHS, 2 * HORIZON_MONTHS]
    examples = materialize(
        _build_examples(Warehouse(spark, source, scope), origins), "cases"
    )
    latest, backtest, earliest = (
        examples.filter(F.col("origin") == origin) for origin in origins
    )

    origin_date = F.last_day(
        F.add_months(F.lit(last_month_end(scope.as_of)), -F.col("origin"))
    )
    return (
        calibrate(latest, backtest)
        .unionByName(calibrate(backtest, earliest))
        .select(
            origin_date.alias("origin_date"),
            "material",
            F.add_months(F.date_add(origin_date, 1), F.col("step")).alias(
                "month_start"
            ),
            F.col("calibrated").alias("forecast_qty"),
            F.when(F.col("origin") > 0, F.col("actual")).alias("actual_qty"),
        )
    )


def _build_examples(warehouse: Warehouse, origins: list[int]) -> DataFrame:
    """Build one row per origin, material and forecast month, for materials with demand in the preceding year."""
    age, quantity = F.col("age"), F.col("quantity")
    weight = F.pow(DECAY, age) / sum(DECAY**month for month in range(LOOKBACK_MONTHS))
    return (
        monthly_demand(warehouse, max(origins) + LOOKBACK_MONTHS)
        .withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("age", F.col("months_ago") - F.col("origin"))
        .filter(age.between(-HORIZON_MONTHS, LOOKBACK_MONTHS - 1))
        .groupBy("material", "origin")
        .agg(
            F.sum(F.when(age >= 0, quantity * weight)).alias("guess"),
            F.concat_ws(
                "/",
                F.count_if(age >= 0),
                F.count_if(age.between(0, HORIZON_MONTHS - 1)),
            ).alias("segment"),
            F.array(
                *(
                    total(quantity, where=age == -1 - step)
                    for step in range(HORIZON_MONTHS)
                )
            ).alias("actuals"),
        )
        .filter(F.col("guess").isNotNull())
        .select(
            "origin",
            "material",
            "guess",
            "segment",
            F.posexplode("actuals").alias("step", "actual"),
        )
    )
