"""Exact monetary arithmetic that is independent of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when


def to_exact_decimal(amount_col: str) -> Column:
    """Cast a floating-point amount to decimal so that addition and subtraction are exact.

    A finite amount of 1e22 or more overflows and fails the job instead of being silently omitted from a sum.
    """
    decimal = col(amount_col).try_cast("decimal(28,6)")
    overflow_error = raise_error(lit(f"{amount_col} is too large to be summed exactly"))
    return coalesce(decimal, when(F.abs(amount_col) < float("inf"), overflow_error))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents and cast it to double."""
    return F.round(amount, 2).cast("double")


def sum_cents(amount_col: str, times: str | None = None) -> Column:
    """Sum an amount column exactly and round to cents. Return null if all amounts are null.

    If ``times`` is given, each row is weighted by the count in that column.
    """
    return round_to_cents(
        F.sum(
            to_exact_decimal(amount_col) * col(times)
            if times
            else to_exact_decimal(amount_col)
        )
    )
