"""Numeric expressions that handle nulls, NaN, infinities and non-numeric strings."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call; `lit` would make a call per element."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite(value: Column) -> Column:
    """Replace non-finite values with null so that aggregations ignore them."""
    return F.when(is_finite(value), value)


def round_money(amount: Column) -> Column:
    """Round a monetary amount to remove floating-point error from summing doubles."""
    return F.round(amount, MONEY_DECIMALS).cast("double")


def sum_money(amount: Column) -> Column:
    """Sum the finite amounts in a group, returning 0 if there are none."""
    return round_money(F.coalesce(F.sum(finite(amount)), F.lit(0.0)))


def sum_if(condition: Column, count_column: str) -> Column:
    """Sum `count_column` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_column))), F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. A plain cast would also accept NaN, 1d or 0x1p3."""
    return finite(F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))
