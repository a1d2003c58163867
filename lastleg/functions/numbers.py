"""Counting and rounding with integer arithmetic, so published metrics never depend on floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, shiftright, when


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sums(*names: str, **expressions: str) -> list[Column]:
    """Build sum aggregates, aliasing each column to its own name and each SQL expression to its keyword."""
    return [
        F.expr(f"sum({expr}) AS {alias}")
        for alias, expr in (dict(zip(names, names)) | expressions).items()
    ]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, with ties away from zero. Return null unless the divisor is positive."""
    divisor = lit(divisor)
    half = shiftright(divisor, 1)
    return when(
        divisor > 0,
        integer_divide(dividend + when(dividend < 0, -half).otherwise(half), divisor),
    )


def scaled_int_to_decimal(value: Column, scale: int) -> Column:
    """Convert a fixed-point integer in units of `10**-scale` to a decimal with that scale."""
    return value.cast("decimal(19,0)") * lit(Decimal(1).scaleb(-scale))


def rounded_ratio(dividend: Column, divisor: Column | int, scale: int) -> Column:
    """Return the ratio of two integers as a decimal, rounded once, half away from zero.

    Rounding Spark's decimal quotient or mean would double-round, causing off-by-one errors in large groups.
    """
    return scaled_int_to_decimal(
        divide_half_up(dividend.cast("long") * 10**scale, divisor), scale
    )
