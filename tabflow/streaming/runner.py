"""Drive a streaming query over the input present now, then stop.

``availableNow`` processes every file (or offset) available at start in one or more
micro-batches, runs the final no-data batch that lets the watermark close windows, and
stops.  Progress lives in the checkpoint folder, so running again later picks up only
new input: the same code serves a scheduled job and a continuous one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass
class RunResult:
    """What a run did: its micro-batch progress reports as dictionaries."""

    progress: list[dict] = field(default_factory=list)

    @property
    def input_rows(self) -> int:
        return sum(p.get("numInputRows", 0) for p in self.progress)

    @property
    def final_watermark(self) -> str | None:
        """The last reported event-time watermark (ISO-8601 text), if the query has one."""
        marks = [p.get("eventTime", {}).get("watermark") for p in self.progress]
        marks = [m for m in marks if m]
        return marks[-1] if marks else None

    @property
    def rows_dropped_by_watermark(self) -> int:
        return sum(
            op.get("numRowsDroppedByWatermark", 0)
            for p in self.progress
            for op in p.get("stateOperators", [])
        )


def _changelog(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog written in ``update`` mode.

    Each micro-batch wrote only the rows whose values changed, under ``batch_id=<n>``;
    the newest version of a key is the one with the highest batch id.  Computed with a
    grouped ``max_by``, so no key's history meets in one place beyond its own versions.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col("batch_id")).alias(c) for c in values]
    )
    return newest.select(*[c for c in log.columns if c != "batch_id"])


def _overwrite_parquet(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start(
    query: DataFrame,
    sink_path: str,
    checkpoint: str,
    mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Start ``query`` writing Parquet at ``sink_path`` with its state in ``checkpoint``.

    ``append`` uses the file sink, whose commit log makes each row land exactly once
    even across restarts.  ``complete`` re-writes the whole result table on every
    micro-batch, replacing the folder; re-running a batch after a failure writes the
    same table again.  ``update`` writes only the rows each micro-batch changed, under
    ``<sink_path>/batch_id=<n>`` (rewritten whole if the batch is re-run), which scales to
    result tables too large to rewrite per trigger; :func:`latest_rows` reads the current
    table back.  ``sink_format="noop"`` computes the result and discards it, for runs
    that only need the progress metrics.
    """
    writer = query.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if sink_format == "noop":
        writer = writer.format("noop")
    elif mode == "append":
        writer = writer.format(sink_format).option("path", sink_path)
    elif mode == "update":
        writer = writer.foreachBatch(_changelog(sink_path))
    else:
        writer = writer.foreachBatch(_overwrite_parquet(sink_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(
    query: DataFrame, sink_path: str, checkpoint: str, mode: str = "append", timeout: float | None = None
) -> RunResult:
    """Process all input available now, wait for the query to stop and report progress."""
    q = start(query, sink_path, checkpoint, mode)
    try:
        q.awaitTermination(timeout)
    finally:
        if q.isActive:
            q.stop()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return RunResult([as_dict(p) for p in q.recentProgress])


def as_dict(progress) -> dict:
    """A progress report as a dictionary, whatever form the session returns it in."""
    if isinstance(progress, dict):
        return progress
    return json.loads(progress.json)
