"""Numeric parsing and exact decimal arithmetic. These expressions never raise on bad values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesift.schemas import LINE_TOTAL, MONEY, PRICE, QUANTITY

# Accepted quantity and price formats (ASCII digits only).
POSITIVE_INTEGER = r"\A[1-9]\d*\z"
PLAIN_NUMBER = r"\A\d+(\.\d+)?\z"
_PLAIN_NUMBER_IN_PRICE_RANGE = r"\A0*\d{1,8}(\.\d+)?\z"

PERCENT = DecimalType(5, 2)


def parse_quantity(text: Column) -> Column:
    """Parse a positive integer with no padding, sign or leading zero; otherwise return null."""
    return F.when(text.rlike(POSITIVE_INTEGER), text).try_cast(QUANTITY)


def parse_price(text: Column) -> Column:
    """Parse a price and round it to cents. Return null if it is malformed or overflows.

    Dollar signs are removed and a comma is always a decimal separator, so ``1,234`` parses as 1.23
    and ``1,234.50`` is malformed.
    """
    return _extract_price_digits(text, PLAIN_NUMBER).try_cast(PRICE)


def parse_unrounded_price(text: Column) -> Column:
    """Parse like :func:`parse_price`, but at scale 8 so that control totals can detect rounding."""
    return _extract_price_digits(text, _PLAIN_NUMBER_IN_PRICE_RANGE).try_cast(
        DecimalType(17, 8)
    )


def _extract_price_digits(text: Column, pattern: str) -> Column:
    digits = F.replace(F.replace(F.trim(text), F.lit("$")), F.lit(","), F.lit("."))
    return F.when(digits.rlike(pattern), digits)


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price, returning null if the result overflows ``LINE_TOTAL``."""
    return (quantity * price).try_cast(LINE_TOTAL)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return :func:`sum_or_zero` cast to the ``MONEY`` type."""
    return sum_or_zero(amount).cast(MONEY)


def ratio(dividend: Column, divisor: Column, result_type: DecimalType) -> Column:
    """Divide and round half away from zero to ``result_type``. Return null if the divisor is 0.

    Spark implicitly rounds decimal division to as few as six places, and double rounding can put
    the last digit off by one. To avoid this, first truncate the quotient exactly at scale + 1.
    """
    step = divisor * F.lit(Decimal(10) ** -(result_type.scale + 1))
    truncated = F.try_divide(dividend - F.try_mod(dividend, step), divisor)
    return F.round(truncated, result_type.scale).cast(result_type)


def percent(part: Column, total: Column, result_type: DecimalType = PERCENT) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(part * 100, total, result_type)
