"""Decimal arithmetic that rounds once, half away from zero.

When a product or quotient needs more than 38 digits of precision, Spark reduces its scale to as low as six.
Rounding that result again can change it by a cent. These helpers avoid such double rounding.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_QUANTITY_TYPE = "decimal(18,3)"
QUANTITY_TYPE = "decimal(28,3)"
UNIT_PRICE_TYPE = "decimal(24,10)"
MONEY_TYPE = "decimal(38,2)"
INTEGRAL_TYPE = "decimal(38,0)"

_NUMERIC_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def null_to_zero(value: Column | str, data_type: str = QUANTITY_TYPE) -> Column:
    """Replace null with 0 and cast to ``data_type``."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def clamp_non_negative(value: Column | str, data_type: str = QUANTITY_TYPE) -> Column:
    """Replace null and negative values with 0 and cast to ``data_type``."""
    return F.greatest(value, F.lit(0)).cast(data_type)


def total(
    value: Column | str, data_type: str = QUANTITY_TYPE, where: Column | None = None
) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return null_to_zero(
        F.sum(value if where is None else F.when(where, value)), data_type
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_integral(text: Column) -> Column:
    """Parse a numeric string and round it to an integer. Return null if it is invalid or exceeds 38 digits."""
    # Handle very small and very large values first: a decimal cast would expand every digit of an extreme exponent.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(_NUMERIC_PATTERN),
        F.when(magnitude < 0.1, 0).when(magnitude < 1e39, text.try_cast(INTEGRAL_TYPE)),
    )


def safe_divide(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return ``dividend / divisor`` rounded to ``scale`` decimal places, or null if the divisor is 0.

    The quotient is truncated exactly after one guard digit, which is enough to round correctly.
    The dividend must be a decimal; either operand may have up to six decimal places.
    """
    scaled_dividend = dividend * 10 ** (scale + 1)
    scaled_quotient = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor), divisor
    ).cast(INTEGRAL_TYPE)
    return F.round(scaled_quotient * F.lit(Decimal(1).scaleb(-scale - 1)), scale).cast(
        f"decimal(38,{scale})"
    )


def scale_integral(value: Column, numerator: Column, denominator: Column) -> Column:
    """Round ``value * numerator / denominator`` to an integer, overflowing to null only if that exceeds 38 digits.

    ``value`` is an integral decimal and the other arguments are small integers. The value is split into a
    multiple of the denominator, which divides exactly, and a remainder small enough to multiply without overflow.
    """
    base = F.lit(Decimal(10**20))
    modulus = base * denominator
    high = F.try_multiply(
        F.try_multiply(F.call_function("div", value, modulus), base), numerator
    )
    low = F.round(value % modulus * numerator / denominator)
    return F.try_add(high, low).cast(INTEGRAL_TYPE)


def extended_price(quantity: Column | str, unit_price: Column | str) -> Column:
    """Return quantity times unit price, rounded to cents.

    Spark rounds a product of this precision to six decimal places. Dividing the price by 10,000 first
    makes that single rounding step equivalent to rounding to cents.
    """
    quantity, unit_price = (
        F.col(value) if isinstance(value, str) else value
        for value in (quantity, unit_price)
    )
    scaled_amount = quantity.cast(QUANTITY_TYPE) * (
        unit_price.cast(UNIT_PRICE_TYPE) * F.lit(Decimal("0.0001"))
    )
    return (scaled_amount * 10_000).cast(MONEY_TYPE)
