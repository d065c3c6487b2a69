"""Sales attribution to windows: by order, by match level, by plant, single-credit, and at historical prices."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.decimals import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    null_to_zero,
    safe_ratio,
    total,
    extended_price,
)
from earmark.operators.joins import lookup_join
from earmark.operators.range_totals import range_totals
from earmark.operators.ranges import DAY, range_join
from earmark.operators.running import running_totals
from earmark.plans.report.matching import (
    ACCOUNT_LEVEL,
    ALL_LEVELS,
    LEVEL_COLUMNS,
    MATCH_KEY,
    MATERIAL_LEVEL,
    PLANT_LEVEL,
    TRACK_LEVEL,
    explode_match_keys,
    get_candidate_sales,
)
from earmark.plans.report.materials import get_snapshots, unit_price
from earmark.plans.report.sales import (
    SALE_GRAIN,
    attributable_lines,
    sold_and_missed_columns,
)
from earmark.plans.windows.base import (
    get_sales_by_level,
    get_sold_lines,
    materialize_windows,
    with_sold_qty,
)
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

_PRICE_DECIMALS = 10


def attribution_detail(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each window's attributed orders, numbered by date, flagging the one that sold through its held stock."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse).select(
        "order_guid", *MATCH_KEY, "start_date", "end_date", "held_qty"
    )
    quantities = sold_and_missed_columns()
    daily_orders = (
        get_candidate_sales(attributable_lines(warehouse), windows)
        .groupBy(*MATCH_KEY, "s_ord_num", DAY)
        .agg(*(F.sum(quantity).alias(name) for name, quantity in quantities.items()))
    )
    orders = (
        range_join(daily_orders, windows, MATCH_KEY, scope.as_of)
        .groupBy("order_guid", "held_qty", "s_ord_num")
        .agg(
            F.min(DAY).alias("order_date"),
            *(total(name).alias(name) for name in quantities),
        )
    )
    ranked_orders = running_totals(
        orders,
        ["order_guid"],
        ["order_date", "s_ord_num"],
        order_position=F.lit(1),
        running_sold_qty=F.col("sold_qty"),
    )
    sold_through = (
        ranked_orders.filter("held_qty > 0 AND running_sold_qty >= held_qty")
        .groupBy("order_guid")
        .agg(F.min("order_position").alias("sold_through_at"))
    )
    return lookup_join(ranked_orders, sold_through, "order_guid").select(
        "order_guid",
        "s_ord_num",
        "order_date",
        "order_position",
        *quantities,
        F.col("running_sold_qty").cast(QUANTITY_TYPE),
        F.col("order_position")
        .eqNullSafe(F.col("sold_through_at"))
        .alias("sells_through"),
    )


def attribution_level_comparison(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare each window's sold quantity when matched at the material, plant, track code and account levels."""
    warehouse = Warehouse(spark, source, scope)
    level_aliases = {
        MATERIAL_LEVEL: "material_qty",
        PLANT_LEVEL: "plant_qty",
        TRACK_LEVEL: "track_qty",
        ACCOUNT_LEVEL: "account_qty",
    }
    level = F.col("sale_level_flag")
    windows_by_level = (
        materialize_windows(warehouse)
        .withColumn("track_code", F.when(level == TRACK_LEVEL, F.col("match_key")))
        .select(
            "order_guid",
            level.alias("own_level"),
            "material",
            "start_date",
            "end_date",
            explode_match_keys(ALL_LEVELS),
        )
        .filter(F.col("match_key").isNotNull())
    )
    return (
        with_sold_qty(
            windows_by_level,
            get_sold_lines(warehouse),
            per=["sale_level_flag"],
            levels=ALL_LEVELS,
        )
        .groupBy("order_guid", "own_level")
        .agg(
            *(
                F.max(F.when(level == key, F.col("sold_qty"))).alias(name)
                for key, name in level_aliases.items()
            )
        )
        .withColumnRenamed("own_level", "sale_level_flag")
    )


def single_credit_attribution(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute each sale to a single window, so credited quantities are additive across windows.

    The most specific match level takes precedence, then the earliest start date, then the smallest ``order_guid``.
    """
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    sales = materialize(get_sales_by_level(get_sold_lines(warehouse), windows), "sales")
    level_priority = F.array_position(
        F.lit(list(LEVEL_COLUMNS)), F.col("sale_level_flag")
    )
    credited_totals = (
        range_join(sales, _resolve_window_overlaps(windows), MATCH_KEY, scope.as_of)
        .groupBy(*SALE_GRAIN)
        .agg(
            F.min_by("order_guid", level_priority).alias("order_guid"),
            F.max("cml_or_qty").alias("cml_or_qty"),
        )
        .groupBy("order_guid")
        .agg(
            F.sum("cml_or_qty").alias("credited_qty"),
            F.count_distinct("s_ord_num").alias("credited_orders"),
        )
    )
    sold_qty = F.col("cml_or_qty").cast(QUANTITY_TYPE)
    credited_qty = null_to_zero("credited_qty")
    totals = range_totals(windows, ["order_guid"], sales, MATCH_KEY, ["cml_or_qty"])
    return totals.join(credited_totals, "order_guid", "left").select(
        "order_guid",
        "material",
        sold_qty.alias("sold_qty"),
        credited_qty.alias("credited_qty"),
        null_to_zero("credited_orders", "bigint").alias("credited_orders"),
        (sold_qty - credited_qty).cast(QUANTITY_TYPE).alias("ceded_qty"),
    )


def off_plant_fulfilment(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate sales for customer-level windows by holding plant and shipping plant."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse).filter(
        F.col("sale_level_flag") != PLANT_LEVEL
    )
    customer_levels = {
        level: column for level, column in LEVEL_COLUMNS.items() if level != PLANT_LEVEL
    }
    join_keys = [*MATCH_KEY, "shipper"]
    shipments = materialize(
        get_candidate_sales(get_sold_lines(warehouse), windows, customer_levels)
        .groupBy(
            *MATCH_KEY, F.struct("plant").alias("shipper"), DAY
        )  # the struct makes plant a null-safe join key
        .agg(F.sum("cml_or_qty").alias("sold_qty"), F.count("*").alias("line_count")),
        "shipments",
    )
    windows_by_shipper = lookup_join(
        windows, shipments.select(join_keys).distinct(), MATCH_KEY, "inner"
    )
    return (
        range_totals(
            windows_by_shipper,
            ["order_guid", "shipper"],
            shipments,
            join_keys,
            ["sold_qty", "line_count"],
        )
        .filter(F.col("line_count") > 0)
        .groupBy(
            F.col("plant").alias("holding_plant"),
            F.col("shipper.plant").alias("shipping_plant"),
        )
        .agg(
            total("sold_qty").alias("sold_qty"), F.count("*").alias("commitment_count")
        )
        .withColumns(
            {
                "is_off_plant": ~F.col("holding_plant").eqNullSafe(
                    F.col("shipping_plant")
                ),
                "holding_share": safe_ratio(
                    "sold_qty",
                    F.sum("sold_qty").over(Window.partitionBy("holding_plant")),
                ),
            }
        )
    )


def cogs_at_historic_price(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each window's COGS at both the price effective on the sale date and the latest price."""
    warehouse = Warehouse(spark, source, scope)
    windows = materialize_windows(warehouse)
    prices = _build_price_intervals(warehouse)
    daily_sales = (
        get_candidate_sales(get_sold_lines(warehouse), windows)
        .groupBy(*MATCH_KEY, DAY)
        .agg(F.sum("cml_or_qty").alias("sold_qty"))
    )
    # Scale the price to an integer so every product and sum stays exact until the final rounding.
    price_units = (F.col("price") * F.lit(Decimal(10**_PRICE_DECIMALS))).cast(
        "decimal(24,0)"
    )
    priced_sales = range_join(
        daily_sales, prices, ["material"], scope.as_of, "left"
    ).withColumns(
        {
            "cost_units": F.col("sold_qty") * price_units,
            "unpriced_qty": F.when(F.col("price").isNull(), F.col("sold_qty")),
        }
    )
    totals = range_totals(
        windows,
        ["order_guid"],
        priced_sales,
        MATCH_KEY,
        ["sold_qty", "unpriced_qty", "cost_units"],
    )
    latest_prices = prices.filter(F.col("end_date") == date.max).select(
        "material", "price"
    )
    cost = F.round("cost_units", 2 - _PRICE_DECIMALS) * F.lit(
        Decimal(1).scaleb(-_PRICE_DECIMALS)
    )
    return lookup_join(totals, latest_prices, "material").select(
        "order_guid",
        "material",
        F.col("sold_qty").cast(QUANTITY_TYPE),
        F.col("unpriced_qty").cast(QUANTITY_TYPE),
        cost.cast(MONEY_TYPE).alias("historic_cogs"),
        extended_price("sold_qty", "price").alias("latest_cogs"),
    )


def _resolve_window_overlaps(windows: DataFrame) -> DataFrame:
    """Trim each window to the days not covered by a higher-priority window with the same match key."""
    preceding_spec = (
        Window.partitionBy(*MATCH_KEY)
        .orderBy("start_date", "order_guid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.groupBy(*MATCH_KEY, "start_date", "end_date")
        .agg(F.min("order_guid").alias("order_guid"))
        .withColumn(
            "start_date",
            F.greatest(
                "start_date", F.date_add(F.max("end_date").over(preceding_spec), 1)
            ),
        )
    )


def _build_price_intervals(warehouse: Warehouse) -> DataFrame:
    """Build each material's effective-dated prices, valid from one priced snapshot until the next."""
    next_start_date = F.lead("start_date").over(
        Window.partitionBy("material").orderBy("start_date")
    )
    return (
        get_snapshots(warehouse)
        .groupBy("material", F.col("week_of").alias("start_date"))
        .agg(F.max(unit_price()).alias("price"))
        .filter(F.col("price").isNotNull())
        .withColumn(
            "end_date", F.coalesce(F.date_sub(next_start_date, 1), F.lit(date.max))
        )
    )
