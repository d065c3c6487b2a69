"""Commitment report scorecards by requestor, seller and inventory analyst."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import MONEY_TYPE, safe_ratio, total
from earmark.operators.joins import lookup_join
from earmark.operators.running import running_totals
from earmark.plans.report.commitments import is_active
from earmark.plans.report.performance import (
    GRACE_PERIOD,
    OVERPERFORMING,
    PERFORMING,
    UNDERPERFORMING,
    ZERO_SALES,
    commitment_report,
)
from earmark.plans.report.stock import is_excess
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize

REVIEW_LIST_LENGTH = 10


def requestor_scorecard(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate commitment performance by requestor, with subtotals by manager and senior manager."""
    hierarchy_cols = [
        "requestor_senior_manager_racfid",
        "requestor_manager_racfid",
        "requestor_racfid",
    ]
    senior_manager, manager, requestor = hierarchy_cols
    org_level = F.when(F.grouping(manager) == 1, "SENIOR_MANAGER").when(
        F.grouping(requestor) == 1, "MANAGER"
    )
    rank = F.col("performance_rank")
    counts = {
        "commitment_count": F.count_distinct("order_guid"),
        "judged_rows": F.count_if(rank != GRACE_PERIOD),
        "kept_rows": F.count_if(rank.isin(PERFORMING, OVERPERFORMING)),
        "zero_sales_rows": F.count_if(rank == ZERO_SALES),
    }
    return (
        commitment_report(spark, source, scope)
        .groupingSets(
            [hierarchy_cols, [senior_manager, manager], [senior_manager]],
            *hierarchy_cols,
        )
        .agg(
            org_level.otherwise("REQUESTOR").alias("org_level"),
            *(count.alias(name) for name, count in counts.items()),
            total("mi_cost", MONEY_TYPE).alias("mi_cost"),
            total("mi_cogs", MONEY_TYPE).alias("mi_cogs"),
        )
        .withColumn("kept_share", safe_ratio("kept_rows", "judged_rows"))
        .select(
            "org_level", *hierarchy_cols, *counts, "kept_share", "mi_cost", "mi_cogs"
        )
    )


def seller_scorecard(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank sellers by unsold committed stock cost within each team and year, and add the prior year's cost."""
    seller_keys = ["seller_manager_racfid", "seller_racfid"]
    yearly_totals = materialize(
        commitment_report(spark, source, scope)
        .filter(F.col("seller_racfid").isNotNull())
        .groupBy(*seller_keys, "active_year")
        .agg(
            F.count_distinct("order_guid").alias("commitment_count"),
            F.count_distinct("sold_to").alias("account_count"),
            total("mi_cost", MONEY_TYPE).alias("mi_cost"),
            total(_unsold_cost(), MONEY_TYPE).alias("unsold_cost"),
        ),
        "sellers",
    )
    # All sellers without a manager form one team, so a team is not assumed to fit in one task.
    team_keys = ["seller_manager_racfid", "active_year"]
    tie_counts = yearly_totals.groupBy(*team_keys, "unsold_cost").agg(
        F.count("*").alias("tied")
    )
    ranks = running_totals(
        tie_counts, team_keys, [F.desc("unsold_cost")], reached=F.col("tied")
    ).selectExpr(*team_keys, "unsold_cost", "int(reached - tied + 1) AS team_rank")
    prior_year_spec = (
        Window.partitionBy(*seller_keys).orderBy("active_year").rangeBetween(-1, -1)
    )
    with_prior_year = yearly_totals.withColumn(
        "prior_unsold_cost", F.max("unsold_cost").over(prior_year_spec)
    )
    return lookup_join(
        with_prior_year, ranks, [*team_keys, "unsold_cost"], "inner", nulls_match=True
    )


def analyst_review_list(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each inventory analyst's top ten slow, blocked or excess active commitments by unsold cost."""
    risk_flags = {
        "is_slow": F.col("performance_rank")
        .isin(ZERO_SALES, UNDERPERFORMING)
        .eqNullSafe(True),
        "is_blocked": F.col("block_status").isNotNull(),
        "is_excess": is_excess(),
    }
    analyst = "inventory_analyst_racfid"
    # Spark pushes the limit below this window's shuffle, so each task emits at most ten rows per analyst.
    rank_spec = Window.partitionBy(analyst).orderBy(F.desc("unsold_cost"), "order_guid")
    return (
        commitment_report(spark, source, scope)
        .withColumns({"unsold_cost": _unsold_cost(), **risk_flags})
        .filter(
            is_active()
            & F.col(analyst).isNotNull()
            & (F.col("unsold_cost") > 0)
            & F.expr(" OR ".join(risk_flags))
        )
        .groupBy(analyst, "order_guid")
        .agg(*(F.max(name).alias(name) for name in ["unsold_cost", *risk_flags]))
        .select(
            analyst,
            "order_guid",
            F.row_number().over(rank_spec).alias("review_position"),
            "unsold_cost",
            *risk_flags,
        )
        .filter(F.col("review_position") <= REVIEW_LIST_LENGTH)
    )


def _unsold_cost() -> Column:
    return F.col("mi_cost") - F.col("mi_cogs")
