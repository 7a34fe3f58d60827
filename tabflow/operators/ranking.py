"""Ranks within groups and top-k lists that stay distributed when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.numbering import global_row_number


def rank_within(
    df: DataFrame,
    partition_by: list[str],
    order_col: str,
    name: str = "rank",
    block_rows: int = 1_000_000,
) -> DataFrame:
    """SQL ``rank()`` of ``order_col`` (ascending, NULLs first) within ``partition_by`` groups.

    Equal values share a rank and leave gaps (5, 5, 9 give 1, 1, 3); NULL group keys
    form a group of their own.  Rather than sorting each group's rows in one task, the
    rows are first counted per (group, value) with map-side partial aggregation.  Running
    counts of smaller values, taken in blocks of ``block_rows`` distinct values, give the
    ranks, which are joined back on the group and value with null-safe equality.
    """
    keys = partition_by + [order_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    ranked = _blocked_ranks(counts, partition_by, order_col, name, block_rows)
    ranks = ranked.select(*[F.col(k).alias(f"__r_{k}") for k in keys], name)
    cond = [df[k].eqNullSafe(ranks[f"__r_{k}"]) for k in keys]
    return df.join(ranks, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def _blocked_ranks(counts: DataFrame, partition_by: list[str], order_col: str, name: str, block_rows: int) -> DataFrame:
    """Ranks from (group, value, __n) counts, without a group-wide window.

    The counts are numbered across the table in (group, value) order and cut into blocks
    of ``block_rows``.  Within a block, a window per (block, group) gives the count of
    smaller values seen in that block; a small table with one row per (block, group)
    carries the totals of the group's earlier blocks.  Rank = 1 + both.
    """
    pos, blk = "__tabflow_value_pos", "__tabflow_block"
    numbered = global_row_number(counts, partition_by + [order_col], pos)
    numbered = numbered.withColumn(blk, F.floor((F.col(pos) - 1) / block_rows).cast("long"))
    local = Window.partitionBy(blk, *partition_by).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    numbered = numbered.withColumn("__local", F.coalesce(F.sum("__n").over(local), F.lit(0)))
    totals = numbered.groupBy(blk, *partition_by).agg(F.sum("__n").alias("__t"))
    earlier = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"__c_{k}") for k in [blk] + partition_by],
        F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__carry"),
    )
    cond = [numbered[k].eqNullSafe(carry[f"__c_{k}"]) for k in [blk] + partition_by]
    joined = numbered.join(carry, cond, "inner")
    return joined.select(
        *partition_by, order_col, "__n", (F.col("__local") + F.col("__carry") + 1).cast("int").alias(name)
    )


def top_k(
    df: DataFrame, order: list, k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``position``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at
    most k rows per partition, so only k rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(position, F.row_number().over(w))
