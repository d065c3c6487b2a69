"""Compare column expressions with exact arithmetic in Python."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from earmark.functions.dates import (
    parse_compact_date,
    last_month_end,
    recent_quarter_ends,
    rounded_months_between,
    month_units_between,
)
from earmark.functions.decimals import (
    safe_divide,
    scale_integral,
    extended_price,
    parse_integral,
)
from earmark.plans.report.materials import unit_price


def evaluate(spark, rows, schema, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def exact(value: Fraction, scale: int = 0) -> Decimal:
    """Round to `scale` decimal places, with ties rounded away from zero."""
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{scale}")


def random_decimal(rng: Random, precision: int, scale: int) -> Decimal:
    limit = 10 ** rng.randint(1, precision) - 1
    return Decimal(f"{rng.randint(-limit, limit)}e-{scale}")


def test_parse_integral(spark):
    cases = {
        "12": 12,
        " 12 ": 12,
        "+7": 7,
        "12.5": 13,
        "-12.5": -13,
        "12.": 12,
        ".5": 1,
        "0.49999999999999999999": 0,
        "1.25e2": 125,
        "5E-1": 1,
        "1e-999999999": 0,
        "0e99": 0,
        "0" * 50 + "7": 7,
        "9" * 38: 10**38 - 1,
        **dict.fromkeys(
            [
                "9" * 39,
                "9" * 38 + ".5",
                "1e38",
                "1e999999999999",
                "1e2147483647",
                "12e2147483646",
            ]
        ),
        **dict.fromkeys(
            [
                "",
                " ",
                ".",
                "1,200",
                "12ea",
                "1 2",
                "\t12",
                "12\n",
                "1e",
                "NaN",
                "1d",
                "١٢",
                None,
            ]
        ),
    }
    assert evaluate(
        spark, [(text,) for text in cases], "t string", parse_integral(F.col("t"))
    ) == list(cases.values())


def test_parse_compact_date(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "99991231": date.max,
        **dict.fromkeys(
            [
                "20230229",
                "20241301",
                "00000000",
                "00000101",
                "2024011",
                "202401011",
                "2024-01-01",
            ]
        ),
        **dict.fromkeys(["", " 20240101", "20240101\n", "+2024011", None]),
    }
    assert evaluate(
        spark, [(text,) for text in cases], "t string", parse_compact_date(F.col("t"))
    ) == list(cases.values())


def test_intervals_between_month_ends_count_as_whole_months(spark):
    cases = {
        (date(2024, 1, 15), date(2024, 4, 15)): [93, 3],
        (date(2024, 1, 31), date(2024, 2, 29)): [31, 1],
        (date(2024, 1, 30), date(2024, 2, 29)): [30, 1],
        (date(2024, 1, 1), date(2024, 1, 16)): [15, 0],
        (date(2024, 1, 1), date(2024, 1, 17)): [16, 1],
        (date(2024, 1, 17), date(2024, 1, 1)): [-16, -1],
    }
    month_diffs = F.array(
        month_units_between(F.col("a"), F.col("b")),
        rounded_months_between(F.col("a"), F.col("b")),
    )
    assert evaluate(spark, list(cases), "a date, b date", month_diffs) == list(
        cases.values()
    )


def test_scale_integral_is_exact_up_to_38_digits_and_null_on_overflow(spark):
    rng = Random(1)
    rows = [
        (
            random_decimal(rng, 38, 0),
            rng.randint(-30_000, 30_000),
            rng.choice([6, 9, 12, 31]),
        )
        for _ in range(2000)
    ]
    rows += [(Decimal(10**38 - 1), numerator, 31) for numerator in (0, 1, 31, 32)] + [
        (Decimal(-3), 1, 6)
    ]
    products = [
        exact(Fraction(value) * numerator / denominator)
        for value, numerator, denominator in rows
    ]
    scaled = scale_integral(F.col("v"), F.col("n"), F.col("d"))
    assert evaluate(spark, rows, "v decimal(38,0), n int, d int", scaled) == [
        product if abs(int(product)) < 10**38 else None for product in products
    ]


@pytest.mark.parametrize("places", [1, 2, 3])
def test_safe_divide_avoids_double_rounding(spark, places):
    rng = Random(2)
    rows = [
        (random_decimal(rng, 28, 3), random_decimal(rng, 38, 0) or Decimal(1))
        for _ in range(2000)
    ]
    midpoint = 5 * 10 ** (22 - places)
    rows += [
        (Decimal(f"{unscaled}e-3"), Decimal(10**20))
        for unscaled in (midpoint, midpoint - 1, -midpoint, 1 - midpoint)
    ]
    expected = [exact(Fraction(a) / Fraction(b), places) for a, b in rows]
    quotient = safe_divide(F.col("a"), F.col("b"), places)
    schema = "a decimal(28,3), b decimal(38,0)"
    assert evaluate(spark, [*rows, (Decimal(1), Decimal(0))], schema, quotient) == [
        *expected,
        None,
    ]


def test_extended_price_avoids_double_rounding(spark):
    rng = Random(3)
    rows = [
        (random_decimal(rng, 20, 3), random_decimal(rng, 24, 10)) for _ in range(2000)
    ]
    rows += [
        (Decimal(sign), Decimal(price))
        for sign in (1, -1)
        for price in ("0.005", "0.0049999999")
    ]
    expected = [
        exact(Fraction(quantity) * Fraction(price), 2) for quantity, price in rows
    ]
    assert (
        evaluate(
            spark, rows, "q decimal(28,3), p decimal(24,10)", extended_price("q", "p")
        )
        == expected
    )


def test_unit_price_avoids_double_rounding(spark):
    rng = Random(4)
    rows = [
        (random_decimal(rng, 18, 4), random_decimal(rng, 9, 0) or Decimal(1))
        for _ in range(2000)
    ]
    rows.append((Decimal("0.0001"), Decimal(2_000_001)))
    expected = [exact(Fraction(price) / Fraction(units), 10) for price, units in rows]
    edge_cases = {
        (Decimal(10), Decimal(0)): 0,
        (None, Decimal(0)): None,
        (Decimal(10), None): None,
    }
    schema = "standard_price decimal(18,4), std_price_unit decimal(9,0)"
    assert evaluate(spark, [*rows, *edge_cases], schema, unit_price()) == [
        *expected,
        *edge_cases.values(),
    ]


def test_month_and_quarter_end_dates():
    assert (
        last_month_end(date(2024, 3, 30))
        == last_month_end(date(2024, 2, 29))
        == date(2024, 2, 29)
    )
    assert recent_quarter_ends(date(2025, 6, 30), 3) == [
        date(2024, 12, 31),
        date(2025, 3, 31),
        date(2025, 6, 30),
    ]
    assert recent_quarter_ends(date(2025, 6, 29), 2) == [
        date(2024, 12, 31),
        date(2025, 3, 31),
    ]
