"""Shards of nearly equal bytes by histogram sort.

Rows get a sortable key.  Candidate boundaries between shards are tested by counting the
exact bytes below them over all partitions; each round narrows the candidates until every
boundary is close enough to its goal.  Only then do the rows move, once.

The upper bits of a key come from the row's group, so the rows of a group (equal texts)
stay together unless the group itself spans a boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabflow.session import checkpointed, read_table

#: Low bits of a key, which order the rows within a group.
ROW_BITS = 24
PROBES = 32
LOW, HIGH = -(1 << 63), (1 << 63) - 1


def sort_key(group: Column, *row: Column) -> Column:
    """A 64-bit key: hash of the group above, hash of the row below."""
    lower = (1 << ROW_BITS) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~lower)).bitwiseOR(F.xxhash64(*row).bitwiseAND(F.lit(lower)))


def interval(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``."""
    edges = np.array(bounds, np.int64)

    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.int64), "right").astype(np.int64))

    return F.pandas_udf(place, LongType())(key)


def histogram(keyed: DataFrame, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows in each interval between ``bounds``."""
    found = keyed.groupBy(interval(F.col("key"), bounds).alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
    for r in found:
        sizes[r["at"]], rows[r["at"]] = r["size"], r["n"]
    return sizes, rows


@dataclass
class _Boundary:
    """A boundary in the making: keys known to lie below and above its goal, with the bytes and rows under them."""

    goal: float
    low: tuple[int, int, int]
    high: tuple[int, int, int]
    done: bool = False

    def probes(self) -> list[int]:
        low, high = self.low[0], self.high[0]
        step = max((high - low) // (PROBES + 1), 1)
        if high - low > 1 << ROW_BITS:  # between groups as long as there are several
            found = {(low + k * max(step, 1 << ROW_BITS)) >> ROW_BITS << ROW_BITS for k in range(1, PROBES + 2)}
            return [p for p in found if low < p < high]
        return list(range(low + step, high, step))

    def nearest(self) -> int:
        return min(self.low, self.high, key=lambda x: abs(x[1] - self.goal))[0]


def find_boundaries(keyed: DataFrame, parts: int, tolerance: float, group_tolerance: float = 0.03) -> list[int]:
    """Keys that cut ``keyed`` (``key``, ``size``) into ``parts`` of equal bytes.

    Each lies within ``tolerance`` times a part's bytes of its goal, or as near as single
    rows allow.  A group is only cut if that brings the boundary nearer by more than
    ``group_tolerance`` times a part's bytes.
    """
    sizes, rows = histogram(keyed, [])
    total, n = int(sizes.sum()), int(rows.sum())
    ends = (LOW, 0, 0), (HIGH, total, n)
    cuts = [_Boundary(total * k / parts, *ends) for k in range(1, parts)]
    while probes := sorted({p for c in cuts if not c.done for p in c.probes() if LOW < p < HIGH}):
        sizes, rows = histogram(keyed, probes)
        known = [(p, int(s), int(r)) for p, s, r in zip(probes, np.cumsum(sizes), np.cumsum(rows))]
        below = np.array([x[1] for x in known])
        for cut in cuts:
            if cut.done:
                continue
            at = int(np.searchsorted(below, cut.goal, "right"))
            cut.low = max(cut.low, *known[max(at - 1, 0) : at], key=lambda x: x[0]) if at else cut.low
            cut.high = min(cut.high, *known[at : at + 1], key=lambda x: x[0]) if at < len(known) else cut.high
            one_group = cut.high[0] - cut.low[0] <= 1 << ROW_BITS
            off = min(abs(cut.low[1] - cut.goal), abs(cut.high[1] - cut.goal)) * parts / max(total, 1)
            close = off <= (max(tolerance, group_tolerance) if one_group else tolerance)
            cut.done = close or cut.high[2] - cut.low[2] <= 1 or cut.high[0] - cut.low[0] <= 1
    return [c.nearest() for c in cuts]


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.002, part_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its gapless place in the shard from 0.

    ``docs`` has ``key`` (see :func:`sort_key`) and ``size``, and must give the same rows
    when read again.  Shards above ``part_bytes`` are ordered in several parts, so no task
    holds a whole shard.  Rows with equal keys are never parted.
    """
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, -(-total // (shards * part_bytes)))
    bounds = find_boundaries(docs.select("key", "size"), shards * parts, tolerance / parts)
    _, rows = histogram(docs.select("key", "size"), bounds)
    spans = rows.reshape(shards, parts)
    offsets = (np.cumsum(spans, axis=1) - spans).ravel()
    starts = docs.sparkSession.createDataFrame([(i, int(x)) for i, x in enumerate(offsets)], "shard_part long, shard_offset long")
    placed = docs.withColumn("shard_part", interval(F.col("key"), bounds)).join(starts, "shard_part")
    order = Window.partitionBy("shard_part").orderBy("key")
    placed = placed.withColumn("slot", F.col("shard_offset") + F.row_number().over(order) - 1)
    return placed.withColumn("shard", F.floor(F.col("shard_part") / parts).cast("int")).drop("shard_part", "shard_offset")


def run_byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    keyed = docs.select(
        "doc_id",
        (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        sort_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    placed = shard_by_bytes(checkpointed(keyed), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
