"""Consecutive numbering of a whole table without funnelling it through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition.  Here the table is range-partitioned and sorted instead, each row gets its
position inside its sorted partition, the result is materialised once (so the sampled
range boundaries cannot change between evaluations), and a small array of per-partition
offsets, one entry per partition, turns positions into global numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.session import checkpointed

_ORDERABLE = (
    T.NumericType,
    T.StringType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BooleanType,
    T.BinaryType,
)


def _tie_breakers(df: DataFrame, order_by: list[str]) -> list[str]:
    """Remaining atomic columns, used so only identical rows can tie."""
    chosen = {c.lower() for c in order_by}
    return [
        f.name
        for f in df.schema.fields
        if f.name.lower() not in chosen and isinstance(f.dataType, _ORDERABLE)
    ]


def parts_for(df: DataFrame, rows_per_part: int = 1_000_000) -> int:
    """How many partitions to deal ``df`` over, so that a task's share stays the same size however many rows there are.

    Small inputs get one for every core.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_part))


def global_row_number(
    df: DataFrame,
    order_by: list[str],
    name: str = "row_number",
    num_partitions: int | None = None,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Number all rows 1..n in ascending ``order_by`` order (NULLs first).

    Ties on ``order_by`` are broken by the other columns, so only fully identical rows
    can swap numbers, and the output (as a set of rows with numbers) does not depend on
    how the input is partitioned.  A last tie-breaker, the row's input id, lets range
    partitioning split even a huge group of identical rows over many tasks.

    Ranges: ``num_partitions`` of them if given; else, with ``rows_per_partition``, the
    input is counted first and cut into ranges of about that many rows; else the
    session's shuffle partition count (adaptive execution may merge small ranges).

    Work: one range shuffle (plus Spark's sampling pass), one reliable checkpoint in the
    shared checkpoint folder, one aggregate returning one count per partition.
    """
    ties = _tie_breakers(df, order_by)
    spread = "__tabflow_spread"
    sort_cols = [F.col(c).asc_nulls_first() for c in order_by + ties] + [F.col(spread)]
    staged = df.withColumn(spread, F.monotonically_increasing_id())
    if not num_partitions and rows_per_partition:
        num_partitions = max(1, -(-df.count() // rows_per_partition))
    if num_partitions:
        ordered = staged.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    else:
        ordered = staged.orderBy(*sort_cols)
    part, pos = "__tabflow_part", "__tabflow_pos"
    located = checkpointed(
        ordered.withColumn(part, F.spark_partition_id()).withColumn(
            pos, F.monotonically_increasing_id()
        )
    )
    counts = located.groupBy(part).count().collect()
    sizes = {r[part]: r["count"] for r in counts}
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return located.withColumn(name, F.lit(None).cast("bigint")).drop(part, pos, spread)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(part) + 1)
    within = F.col(pos) - F.shiftleft(F.col(part).cast("bigint"), 33)
    return located.withColumn(name, offset_of + within + 1).drop(part, pos, spread)


def dense_ids(
    df: DataFrame, key: str, id_name: str, num_partitions: int | None = None
) -> DataFrame:
    """Each distinct value of ``key`` (NULL included once) with an id 1..k in key order.

    Ids depend only on the set of values, never on partitioning, so every job that
    recomputes them from the same input gets the same ids.  The distinct values are
    checkpointed first, so the input is aggregated once however many passes the
    numbering makes.
    """
    values = checkpointed(df.select(key).distinct())
    return global_row_number(values, [key], id_name, num_partitions)
