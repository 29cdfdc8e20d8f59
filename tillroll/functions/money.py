"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gross_revenue(price: Column, quantity: Column, scale: T.DecimalType = T.DecimalType(20, 2)) -> Column:
    """price * quantity, exact; the discount is ignored."""
    return (price * quantity.cast(T.DecimalType(10, 0))).cast(scale)


def net_revenue(price: Column, quantity: Column, discount: Column,
                scale: T.DecimalType = T.DecimalType(20, 2)) -> Column:
    """price * quantity * (1 - discount), exact, rounded half away from zero to cents."""
    exact = price * quantity.cast(T.DecimalType(10, 0)) * (F.lit(1).cast(T.DecimalType(1, 0)) - discount)
    return F.round(exact, 2).cast(scale)
