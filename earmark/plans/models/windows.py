"""Predict a commitment window's sales from the data available at its start date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import month_start
from earmark.functions.decimals import (
    LINE_QUANTITY_TYPE,
    INTEGRAL_TYPE,
    clamp_non_negative,
    null_to_zero,
)
from earmark.plans.models.calibration import calibrate
from earmark.plans.report.matching import ALL_LEVELS, MATERIAL_LEVEL, TRACK_LEVEL
from earmark.plans.report.sales import is_in_reported_years, sale_lines
from earmark.plans.windows.base import materialize_windows, with_quantities
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.session import shuffles_sized_for
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

HOLDOUT_MONTHS = 6
LOOKBACK_DAYS = 180


def zero_sales_risk(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the probability that a window has no orders, using logistic regression trained on ended windows."""
    examples = _build_examples(Warehouse(spark, source, scope))
    features = _risk_features(scope)
    had_no_orders = F.col("line_count") == 0
    training = examples.filter("is_training").select(
        array_to_vector(F.array(*features)).alias("features"),
        had_no_orders.cast("double").alias("label"),
    )
    log_odds = F.lit(0.0)
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        terms = (
            feature * weight
            for feature, weight in zip(features, model.coefficients.toArray().tolist())
        )
        log_odds = sum(terms, F.lit(model.intercept))
    return examples.filter("NOT is_training").select(
        "order_guid",
        (1 / (1 + F.exp(-log_odds))).alias("risk"),
        F.when(F.col("end_date") < scope.as_of, had_no_orders).alias("had_no_orders"),
    )


def commitment_demand_estimate(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate the demand for each commitment window.

    The initial estimate is the promised quantity plus the same buyers' baseline demand. It is calibrated
    on ended windows with the same reason code and a similar share of baseline demand. Windows whose
    material had no sales in the lookback period form a separate segment.
    """
    promised_qty = null_to_zero("total_expected_sale_qty", INTEGRAL_TYPE)
    # Average the square roots of line quantities so a single outlier does not dominate the baseline demand.
    lookback_qty = null_to_zero(
        F.try_divide(F.pow("earlier_roots", 2), "earlier_lines"), "double"
    )
    baseline_qty = lookback_qty * _duration_days() / LOOKBACK_DAYS
    estimate = (
        F.when(promised_qty > 0, promised_qty.cast("double")).otherwise(
            F.col("held_qty")
        )
        + baseline_qty
    )
    segment_key = F.concat_ws(
        "/",
        "reason_code",
        promised_qty > 0,
        F.ceil(4 * F.try_divide(baseline_qty, estimate)),
    )
    examples = _build_examples(Warehouse(spark, source, scope)).withColumns(
        {
            "guess": estimate,
            "segment": F.when(F.col("material_lines") > 0, segment_key).otherwise(
                "dormant"
            ),
            "actual": F.col("demand_qty"),
        }
    )
    training = examples.filter("is_training")
    predicted_qty = F.lit(0.0) if training.isEmpty() else F.col("calibrated")
    return calibrate(examples.filter("NOT is_training"), training).select(
        "order_guid",
        promised_qty.alias("promised_qty"),
        predicted_qty.alias("predicted_qty"),
        F.when(F.col("end_date") < scope.as_of, F.col("demand_qty")).alias(
            "actual_qty"
        ),
    )


def get_training_cutoff(scope: Scope) -> date:
    """Return the first day of the holdout period, which is excluded from training."""
    return month_start(scope.as_of, 1 - HOLDOUT_MONTHS)


def _build_examples(warehouse: Warehouse) -> DataFrame:
    """Return each window with its outcome and the prior sales for its match key and material.

    The lookback never extends past the training cutoff, so later sales cannot leak into the features.
    """
    scope = warehouse.scope
    cutoff = F.lit(get_training_cutoff(scope))
    windows = materialize_windows(warehouse)
    feature_cutoff = F.least("start_date", cutoff)
    lookback_bounds = {
        "since": F.date_sub(feature_cutoff, LOOKBACK_DAYS),
        "until": F.date_sub(feature_cutoff, 1),
    }
    periods = windows.withColumns(lookback_bounds).selectExpr(
        "order_guid",
        "material",
        f"""stack(3,
            'during', sale_level_flag, match_key, start_date, end_date,
            'earlier', sale_level_flag, match_key, since, until,
            'material', '{MATERIAL_LEVEL}', material, since, until
        ) AS (period, sale_level_flag, match_key, start_date, end_date)""",
    )
    is_attributable = is_in_reported_years(scope)
    measures = {
        "roots": F.sqrt(clamp_non_negative("cml_or_qty")).cast(LINE_QUANTITY_TYPE),
        "all_lines": F.lit(1),
        "attributable_quantity": F.when(is_attributable, F.col("cml_or_qty")),
        "attributable_lines": F.when(is_attributable, 1),
    }
    metrics = {
        "demand_qty": ("during", "attributable_quantity"),
        "line_count": ("during", "attributable_lines"),
        "earlier_roots": ("earlier", "roots"),
        "earlier_lines": ("earlier", "all_lines"),
        "material_lines": ("material", "all_lines"),
    }
    pivot_exprs = [
        F.expr(f"max(if(period = '{period}', {measure}, NULL)) AS {name}")
        for name, (period, measure) in metrics.items()
    ]
    with shuffles_sized_for(
        warehouse.spark, warehouse.table("order_lines").count() + periods.count()
    ):
        # With hot keys, this call shuffles the order lines eagerly.
        totals = with_quantities(
            periods, sale_lines(warehouse), measures, per=["period"], levels=ALL_LEVELS
        )
        examples = windows.join(
            totals.groupBy("order_guid").agg(*pivot_exprs), "order_guid"
        )
        return materialize(
            examples.withColumn("is_training", F.col("end_date") < cutoff), "cases"
        )


def _risk_features(scope: Scope) -> list[Column]:
    features = [
        *(F.col("reason_code") == reason for reason in scope.reported_reasons),
        F.col("sale_level_flag") == TRACK_LEVEL,
        null_to_zero("total_expected_sale_qty", INTEGRAL_TYPE) > 0,
        F.log(_duration_days()),
        F.log1p("held_qty"),
        F.col("earlier_lines") > 0,
        F.log1p("earlier_lines"),
        F.col("material_lines") > 0,
        F.log1p("material_lines"),
    ]
    return [feature.cast("double") for feature in features]


def _duration_days() -> Column:
    return F.datediff("end_date", "start_date") + 1
