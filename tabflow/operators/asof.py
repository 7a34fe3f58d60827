"""The latest event at or before a time, per key, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK, _ASKED, _HERE = "__tabflow_block", "__tabflow_asked", "__tabflow_here"


def latest_at(asked: DataFrame, events: DataFrame, key: str, at: str, time: str, value: str, name: str, block_seconds: int = 600) -> DataFrame:
    """``asked`` with ``name``, a struct of the ``time`` and ``value`` of the latest event at or before ``at``.

    ``asked`` and ``events`` share the column ``key``.  Among events at one time the largest
    value counts, and ``name`` is null where there is no event.  Rows of ``asked`` without a
    key or time have no answer and are left out.

    Time is cut into blocks, and each (key, block) is searched on its own, so a busy key
    spreads over as many tasks as it has blocks.  What a block hands on to later ones is one
    row, its last event; only those rows meet per key.
    """

    def block(c: str):
        return F.floor(F.unix_micros(c) / (block_seconds * 1_000_000)).cast("long").alias(_BLOCK)

    distinct = events.dropna(subset=[key, time, value]).groupBy(key, time).agg(F.max(value).alias(value))
    event = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    happened = distinct.select(key, block(time), F.col(time).alias(at), event.alias(name), F.lit(0).alias(_ASKED))
    probes = asked.dropna(subset=[key, at]).select("*", block(at), F.lit(1).alias(_ASKED))
    rows = happened.unionByName(probes, allowMissingColumns=True)

    so_far = Window.partitionBy(key, _BLOCK).orderBy(at, _ASKED).rowsBetween(Window.unboundedPreceding, 0)
    searched = rows.withColumn(_HERE, F.last(name, ignorenulls=True).over(so_far)).where(F.col(_ASKED) == 1)

    earlier = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, _BLOCK).agg(F.max(name).alias(name))
    ends = ends.select(key, _BLOCK, F.last(name, ignorenulls=True).over(earlier).alias(name))
    return searched.drop(name).join(ends, [key, _BLOCK]).select(*asked.columns, F.coalesce(_HERE, name).alias(name))
