"""Unbroken runs in ordered series, found without gathering a series in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK, _BREAK, _BEFORE = "__tabflow_block", "__tabflow_break", "__tabflow_before"


def number_spells(rows: DataFrame, key: str, time: str, breaks: Column, name: str, block_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``name``: how many rows of the same ``key`` up to this one, in order of ``time``, satisfy ``breaks``.

    Rows between two breaks share a number, so grouping the other rows by ``key`` and
    ``name`` gives each unbroken run.  ``time`` must be unique per key.

    The count runs inside blocks of time.  Each block then adds the breaks of the key's
    earlier blocks, so a run across the border of two blocks keeps one number, and only one
    row a block meets per key.
    """
    block = F.floor(F.unix_micros(time) / (block_seconds * 1_000_000)).cast("long")
    marked = rows.withColumns({_BLOCK: block, _BREAK: F.coalesce(breaks, F.lit(False)).cast("long")})
    so_far = Window.partitionBy(key, _BLOCK).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn(name, F.sum(_BREAK).over(so_far))
    earlier = Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy(key, _BLOCK).agg(F.sum(_BREAK).alias(_BREAK))
    blocks = blocks.select(key, _BLOCK, F.coalesce(F.sum(_BREAK).over(earlier), F.lit(0)).alias(_BEFORE))
    return counted.join(blocks, [key, _BLOCK]).select(*rows.columns, (F.col(name) + F.col(_BEFORE)).alias(name))
