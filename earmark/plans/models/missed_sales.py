"""Estimate missed-sale risk by material and plant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import month_start
from earmark.functions.decimals import total
from earmark.operators.joins import lookup_join
from earmark.plans.report.sales import is_accepted, sale_lines
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

HOLDOUT_MONTHS = 3

# Prior strength: the line count at which a material's, plant's or pair's observed rate and prior have equal weight.
PRIOR_LINES = {"material": 20, "plant": 50}
PAIR_PRIOR_LINES = 200


def missed_sale_risk(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the probability of a missed order line per material and plant, alongside last quarter's actuals.

    Most pairs have too few lines for a reliable estimate. The material and plant rates are shrunk toward
    the overall rate, and their odds are combined into a prior that smooths the pair's observed rate.
    """
    is_training = F.col("doc_date") < month_start(scope.as_of, 1 - HOLDOUT_MONTHS)
    is_missed = ~is_accepted()
    pair_counts = materialize(
        sale_lines(Warehouse(spark, source, scope))
        .filter(
            F.col("material").isNotNull()
            & F.col("plant").isNotNull()
            & (F.col("doc_date") <= scope.as_of)
        )
        .groupBy("material", "plant")
        .agg(
            F.count_if(is_training).alias("seen"),
            F.count_if(is_training & is_missed).alias("missed"),
            F.count_if(~is_training).alias("line_count"),
            F.count_if(~is_training & is_missed).alias("missed_lines"),
        ),
        "pairs",
    )
    overall_rate = F.lit(
        pair_counts.select(
            _smoothed_rate(
                total("missed", "bigint"), total("seen", "bigint"), F.lit(0.5), 1
            )
        ).first()[0]
    )

    scored = pair_counts.filter(F.col("line_count") > 0)
    for key, prior_lines in PRIOR_LINES.items():
        rate = _smoothed_rate(F.sum("missed"), F.sum("seen"), overall_rate, prior_lines)
        scored = lookup_join(
            scored, pair_counts.groupBy(key).agg(_odds(rate).alias(f"{key}_odds")), key
        )
    odds = F.col("material_odds") * F.col("plant_odds") / _odds(overall_rate)
    predicted_rate = _smoothed_rate(
        F.col("missed"), F.col("seen"), odds / (1 + odds), PAIR_PRIOR_LINES
    )
    return scored.select(
        "material",
        "plant",
        "line_count",
        "missed_lines",
        predicted_rate.alias("predicted_rate"),
    )


def _smoothed_rate(
    missed_lines: Column, total_lines: Column, prior_rate: Column, prior_lines: int
) -> Column:
    return (missed_lines + prior_rate * prior_lines) / (total_lines + prior_lines)


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)
