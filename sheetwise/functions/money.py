"""Money expressions: decimals with two places, rounded half-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c: Column) -> Column:
    """Round half-up to cents (``round`` on decimals is HALF_UP; ``bround`` would be half-even)."""
    return F.round(c.cast("decimal(38,10)"), 2).cast(MONEY)


def split_share(total: Column, share: str) -> tuple[Column, Column]:
    """Split a cent amount: the first share rounded half-up, the remainder to the second."""
    first = cents(total * F.lit(share).cast("decimal(5,4)"))
    return first, (total - first).cast(MONEY)
