"""Exact decimal arithmetic for amounts, rates and rouble values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.schemas import AMOUNT, RUB


def amount(col: Column) -> Column:
    """Cast back to the amount type; sums widen the precision."""
    return col.cast(AMOUNT)


def rub(col: Column) -> Column:
    return col.cast(RUB)


def to_rub(amount_col: Column, rate_col: Column) -> Column:
    """Amount times rate, exact; a missing rate counts as 1."""
    return (amount_col * F.coalesce(rate_col, F.lit(1).cast("decimal(14,8)"))).cast(RUB)


def sum_amount(col: Column | str) -> Column:
    """Sum in the amount type, 0 when nothing is summed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT)


def sum_rub(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(RUB)
