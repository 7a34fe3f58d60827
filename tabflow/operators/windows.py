"""Row-count moving averages over ordered series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_average(
    df: DataFrame,
    value: str,
    order_col: str,
    partition_by: list[str | Column],
    rows: int = 20,
    name: str = "avg",
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """Mean of the non-null ``value`` over the row and the ``rows - 1`` rows before it.

    Rows are ordered by ``order_col`` within ``partition_by``; the first rows of a
    partition use shorter frames.  ``tie_breakers`` order rows that share an
    ``order_col`` value so the result is repeatable.
    """
    order = [F.col(c).asc_nulls_first() for c in [order_col] + (tie_breakers or [])]
    w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(1 - rows, 0)
    return df.withColumn(name, F.avg(F.col(value)).over(w))
