"""Recommended hold quantity and plant for each open commitment.

Uses the newsvendor model: the underage cost is the lost margin, and the overage cost is the holding
cost, plus a write-off if the material is discontinued. Demand until the next review is assumed to follow
a logistic distribution, which gives the optimal quantity and its expected cost in closed form.

The keep, resize and move options are compared on total cost, including freight and change costs, and
the cheapest is recommended. Quantities are limited to stock that is available or can be purchased in time.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.decimals import MONEY_TYPE, QUANTITY_TYPE, null_to_zero, total
from earmark.operators.joins import lookup_join
from earmark.plans.inventory.rates import lane_costs, material_rates
from earmark.plans.report.matching import MATCH_KEY, get_candidate_sales
from earmark.plans.report.materials import is_discontinued, get_latest_prices
from earmark.plans.report.sales import sale_lines
from earmark.plans.report.stock import get_plant_stock
from earmark.plans.windows.base import current_windows
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

_DAYS_PER_YEAR = 365
_QUANTITY_COLUMNS = ("recommended_qty", "available_qty", "transfer_qty", "purchase_qty")


@dataclass(frozen=True)
class HoldingPolicy:
    """Planning assumptions. The first four are fractions of the unit price; listed rates override them."""

    lost_margin: float = 0.30
    yearly_holding_cost: float = 0.25
    write_off_cost: float = 0.60
    freight_cost: float = 0.02
    # Cost of shipping individual orders from another plant, as a multiple of the bulk transfer cost.
    parcel_factor: float = 2.0
    look_back_days: int = 180
    review_days: int = 90
    # The weight of a new window's stated forecast decays linearly to zero over this many days.
    trust_days: int = 120
    # A resize must change the quantity by more than this fraction.
    resize_tolerance: float = 0.25


DEFAULT_POLICY = HoldingPolicy()


def hold_quantity_recommendation(
    spark: SparkSession,
    source: str,
    scope: Scope = DEFAULT_SCOPE,
    policy: HoldingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Recommend ``KEEP``, ``RESIZE``, ``MOVE`` or ``RELEASE`` for each open window, with a quantity and plant.

    Additional stock comes first from ``available_qty``, the window's equal share of the available stock
    at the recommended plant. The remainder is ``transfer_qty``, transferred from the current plant, and
    ``purchase_qty``. ``expected_saving`` is the saving until the next review, or null if there is no price.
    """
    warehouse = Warehouse(spark, source, scope)
    windows = materialize(current_windows(warehouse).filter("is_open"), "windows")
    materials = (
        get_latest_prices(warehouse)
        .groupBy("material")
        .agg(
            F.max("standard_price").alias("unit_price"),
            F.bool_or(is_discontinued("sales_status", scope)).alias("is_discontinued"),
        )
    )
    df = _with_recent_demand(windows, warehouse, policy)
    df = lookup_join(
        df, lookup_join(materials, material_rates(warehouse), "material"), "material"
    )
    for origin_col, destination_col, cost_col in (
        ("plant", "main_plant", "lane_out"),
        ("main_plant", "plant", "lane_back"),
    ):
        df = lookup_join(
            df,
            lane_costs(warehouse).toDF(origin_col, destination_col, cost_col),
            [origin_col, destination_col],
        )
    df = _with_available_stock(
        materialize(_with_forecast(df, scope, policy), "outlook"), warehouse
    )
    return _with_recommendation(df, policy).select(
        "order_guid",
        "material",
        "plant",
        "held_qty",
        "horizon_days",
        F.round("mean", 3).alias("expected_demand_qty"),
        "best.action",
        "best.recommended_plant",
        *(
            F.col("best")[name].cast(QUANTITY_TYPE).alias(name)
            for name in _QUANTITY_COLUMNS
        ),
        "expected_saving",
    )


def _with_recent_demand(
    windows: DataFrame, warehouse: Warehouse, policy: HoldingPolicy
) -> DataFrame:
    """Add the daily demand mean and variance, split evenly among windows with the same match key, the
    highest-volume plant as ``main_plant``, and the demand shares of that plant and the window's current plant.
    """
    scope = warehouse.scope
    lookback_start = scope.as_of - timedelta(days=policy.look_back_days - 1)
    window_counts = windows.groupBy(*MATCH_KEY).agg(F.count("*").alias("sharing"))
    lookback_ranges = window_counts.withColumns(
        {"start_date": F.lit(lookback_start), "end_date": F.lit(scope.as_of)}
    )
    quantity = F.col("cml_or_qty").cast("double")
    demand_by_plant = (
        get_candidate_sales(
            sale_lines(warehouse).filter(F.col("doc_date") >= lookback_start),
            lookback_ranges,
        )
        .filter(quantity > 0)
        .groupBy(*MATCH_KEY, "plant")
        .agg(
            F.sum("cml_or_qty").cast("double").alias("quantity"),
            F.sum(quantity * quantity).alias("squares"),
        )
    )
    demand_by_plant = materialize(demand_by_plant, "demand")
    eligible_plants = warehouse.table("plants").filter(
        F.col("plant").startswith(scope.plant_prefix)
    )
    top_plant = F.max(F.when(F.col("is_usable"), F.struct("quantity", "plant")))
    demand_by_key = (
        lookup_join(
            demand_by_plant,
            eligible_plants.selectExpr("plant", "true AS is_usable").distinct(),
            "plant",
        )
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("squares").alias("squares"),
            top_plant.alias("main"),
        )
    )
    current_plant_demand = demand_by_plant.select(
        *MATCH_KEY, "plant", F.col("quantity").alias("own_quantity")
    )
    window_days = F.col("sharing") * policy.look_back_days
    return lookup_join(
        lookup_join(windows, demand_by_key.join(window_counts, MATCH_KEY), MATCH_KEY),
        current_plant_demand,
        [*MATCH_KEY, "plant"],
    ).select(
        *windows.columns,
        F.col("main.plant").alias("main_plant"),
        (F.col("main.quantity") / F.col("quantity")).alias("main_share"),
        F.coalesce(
            null_to_zero("own_quantity", "double") / F.col("quantity"), F.lit(1.0)
        ).alias("own_share"),
        (F.col("quantity") / window_days).alias("daily_mean"),
        (F.col("squares") / window_days).alias("daily_variance"),
    )


def _with_forecast(df: DataFrame, scope: Scope, policy: HoldingPolicy) -> DataFrame:
    """Add the demand ``mean`` and logistic scale (``spread``) until the next review, and costs relative to unit price."""

    def normalize_by_price(rate_col: str, default: float) -> Column:
        price = F.when(F.col("unit_price") > 0, F.col("unit_price").cast("double"))
        return F.coalesce(F.col(rate_col) / price, F.lit(default))

    as_of = F.lit(scope.as_of)
    horizon = F.least(F.datediff("end_date", as_of), F.lit(policy.review_days))
    forecast_weight = F.greatest(
        1 - F.datediff(as_of, "start_date") / policy.trust_days, F.lit(0.0)
    )
    daily_forecast = (
        F.greatest(F.col("monthly_forecast_sale").cast("double"), F.lit(0.0))
        * 12
        / _DAYS_PER_YEAR
    )
    mean = horizon * F.greatest(
        null_to_zero("daily_mean", "double"), forecast_weight * daily_forecast
    )
    # Forecast demand with no sales history is assumed to arrive one unit at a time (Poisson: variance = mean).
    variance = F.greatest(horizon * F.col("daily_variance"), mean)
    write_off = F.when(F.col("is_discontinued"), policy.write_off_cost).otherwise(0.0)
    daily_holding_cost = normalize_by_price(
        "daily_holding_cost", policy.yearly_holding_cost / _DAYS_PER_YEAR
    )
    return df.withColumns(
        {
            "horizon_days": horizon,
            "is_unproven": (forecast_weight > 0) & (mean == 0) & (horizon > 0),
            "can_buy": F.coalesce(F.col("lead_time_days") < horizon, F.lit(True)),
            "mean": mean,
            "spread": F.sqrt(3 * variance) / math.pi,
            "margin": normalize_by_price("unit_margin", policy.lost_margin),
            "leftover_cost": daily_holding_cost * policy.review_days + write_off,
            "change_cost": normalize_by_price("change_cost", 0.0),
            "lane_out": normalize_by_price("lane_out", policy.freight_cost),
            "lane_back": normalize_by_price("lane_back", policy.freight_cost),
        }
    )


def _with_available_stock(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``free_here`` and ``free_there``, splitting each plant's stock evenly among the windows that could use it."""
    join_keys = ["material", "plant"]
    candidate_plants = df.select(
        "material",
        F.explode(F.array_distinct(F.array("plant", "main_plant"))).alias("plant"),
    )
    stock = (
        get_plant_stock(warehouse)
        .groupBy(join_keys)
        .agg(total("plant_atp", "double").alias("stock"))
    )
    allocations = stock.join(
        candidate_plants.groupBy(join_keys).count(), join_keys
    ).select(*join_keys, F.floor(F.col("stock") / F.col("count")))
    for plant_col, available_col in (
        ("plant", "free_here"),
        ("main_plant", "free_there"),
    ):
        df = lookup_join(
            df,
            allocations.toDF("material", plant_col, available_col),
            ["material", plant_col],
        ).fillna(0, available_col)
    return df


def _with_recommendation(df: DataFrame, policy: HoldingPolicy) -> DataFrame:
    """Add the lowest-cost option as ``best``, and its ``expected_saving`` relative to ``KEEP``."""
    held_qty = F.col("held_qty").cast("double")
    zero = F.lit(0.0)
    quantile = F.col("mean") + F.col("spread") * F.log(
        F.col("margin") / F.col("leftover_cost")
    )
    optimal_qty = (
        F.greatest(F.round(quantile), zero).try_cast(QUANTITY_TYPE).cast("double")
    )

    def build_option(action: Column | str, quantity: Column, is_move: bool) -> Column:
        available_qty = F.col("free_there" if is_move else "free_here")
        transfer_qty = (
            F.least(held_qty, F.greatest(quantity - available_qty, zero))
            if is_move
            else zero
        )
        # Orders at the other candidate plant ship individually. Orders at any third plant do so under either option.
        parcel_cost = (
            F.col("own_share") * F.col("lane_back")
            if is_move
            else F.col("main_share") * F.col("lane_out")
        )
        unit_freight = F.when(
            F.col("main_plant") != F.col("plant"), policy.parcel_factor * parcel_cost
        ).otherwise(0.0)
        change_cost = F.when(
            (quantity != held_qty) | F.lit(is_move), F.col("change_cost")
        ).otherwise(0.0)
        quantities = (
            quantity,
            available_qty,
            transfer_qty,
            F.greatest(quantity - available_qty - held_qty, zero),
        )
        return F.struct(
            (
                _expected_cost(quantity, unit_freight)
                + transfer_qty * F.col("lane_out")
                + change_cost
            ).alias("cost"),
            F.lit(action).alias("action"),
            F.col("main_plant" if is_move else "plant").alias("recommended_plant"),
            *(
                column.alias(name)
                for column, name in zip(quantities, _QUANTITY_COLUMNS)
            ),
        )

    def get_feasible_qty(available_col: str) -> Column:
        supply_limit = F.when(
            ~F.col("can_buy") | F.col("is_discontinued"),
            held_qty + F.col(available_col),
        )
        return F.when(
            optimal_qty.isNotNull() & ~F.col("is_unproven"),
            F.least(optimal_qty, supply_limit),
        )

    resize_qty = F.col("qty_here")
    move_qty = F.col("qty_there")
    resize_option = build_option(
        F.when(resize_qty == 0, "RELEASE").otherwise("RESIZE"),
        resize_qty,
        is_move=False,
    )
    options = (
        F.col("kept"),
        F.when(
            F.abs(resize_qty - held_qty) > held_qty * policy.resize_tolerance,
            resize_option,
        ),
        F.when(
            (move_qty > 0) & (F.col("main_plant") != F.col("plant")),
            build_option("MOVE", move_qty, is_move=True),
        ),
    )
    return (
        df.withColumns(
            {
                "qty_here": get_feasible_qty("free_here"),
                "qty_there": get_feasible_qty("free_there"),
            }
        )
        .withColumn("kept", build_option("KEEP", held_qty, is_move=False))
        .withColumn("best", F.least(*options))
        .withColumn(
            "expected_saving",
            F.expr(f"try_cast((kept.cost - best.cost) * unit_price AS {MONEY_TYPE})"),
        )
    )


def _expected_cost(stock_qty: Column, unit_freight: Column) -> Column:
    """Return the expected cost of shortage, overstock and freight on units sold, relative to unit price."""
    net_demand = F.col("mean") - stock_qty
    scale = F.col("spread")
    uncertainty_term = scale * F.log1p(F.exp(-F.try_divide(F.abs(net_demand), scale)))
    expected_shortage = F.greatest(net_demand, F.lit(0.0)) + null_to_zero(
        uncertainty_term, "double"
    )
    expected_sales = F.greatest(F.col("mean") - expected_shortage, F.lit(0.0))
    return (
        F.col("margin") * expected_shortage
        + F.col("leftover_cost") * (expected_shortage - net_demand)
        + unit_freight * expected_sales
    )
