"""Percentages and monetary totals computed with exact arithmetic, never floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when, zeroifnull

from taskfolio.model import MONEY_TOTAL, PERCENT

HUNDREDTH = Decimal("0.01")


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals; null unless ``total > 0``."""
    basis_points = call_function("div", part * 20_000 + total, total * 2)
    return when(total > 0, basis_points * HUNDREDTH).cast(PERCENT)


def money_sum(amount: Column) -> Column:
    """Sum amounts, widening the type first to avoid overflow. Return 0.00 if there are none."""
    return coalesce(F.sum(amount.cast(MONEY_TOTAL)), lit(0))


def coalesce_to_zero(*columns: str) -> list[Column]:
    """Replace nulls with zero in the given columns, e.g. counts and sums after an outer join."""
    return [zeroifnull(name).alias(name) for name in columns]
