"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(31,2)"


def amount() -> Column:
    """Return a sale's revenue as quantity times unit price, or null if either is null."""
    return F.col("cantidad") * F.col("precio_unitario")


def total(amounts: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amounts).cast(MONEY_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(value, F.lit(0)).cast(MONEY_TYPE)


def sum_or_zero(amounts: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amounts))
