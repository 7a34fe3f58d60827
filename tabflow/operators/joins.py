"""Catalogue-style joins: matched, unmatched and per-match forms.

The right side of a semi, anti or null-test join only contributes its keys, so it is
reduced to distinct keys first.  Map-side partial aggregation collapses a hot key to
one row per task before any shuffle, which keeps a key holding a third of the rows
from becoming one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def rows_with_match(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key occurs in ``right``, each as often as it occurs in ``left``."""
    return left.join(distinct_keys(right, key), key, "left_semi")


def rows_without_match(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key occurs nowhere in ``right`` (NULL keys never match)."""
    return left.join(distinct_keys(right, key), key, "left_anti")


def rows_per_match(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows repeated once per matching right row, with only left columns.

    Written as a left outer join filtered to matched rows; Catalyst turns it into an
    inner join, and the repetition happens where the right rows live, so a hot key's
    output is produced by many tasks.
    """
    marker = "__tabflow_match"
    r = right.select(F.col(key).alias(marker))
    return (
        left.join(r, left[key] == r[marker], "left")
        .where(F.col(marker).isNotNull())
        .select(*[left[c] for c in left.columns])
    )


def rows_without_match_outer_form(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows with no match, stated as a left outer join plus a NULL test.

    Same rows as :func:`rows_without_match`; the right side is reduced to distinct keys so
    matched rows are not multiplied before the filter drops them.
    """
    marker = "__tabflow_match"
    r = distinct_keys(right, key).select(F.col(key).alias(marker))
    return (
        left.join(r, left[key] == r[marker], "left")
        .where(F.col(marker).isNull())
        .select(*[left[c] for c in left.columns])
    )
