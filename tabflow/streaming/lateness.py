"""How many rows an event-time watermark discards as too late.

Spark drops a row as late when its event time is at or before the watermark that was in
force for the previous micro-batch (the latest event time seen up to then, minus the
allowed delay).  Stateful operators report such rows as ``numRowsDroppedByWatermark``;
this job drops repeats of an event time behind the watermark and sums those reports.  The
count therefore depends on how the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.streaming.runner import RunResult, as_dict, start


def watermarked_times(stream: DataFrame, time_col: str, delay: str = "1 minute") -> DataFrame:
    """One row per distinct event time behind a ``delay`` watermark on ``time_col``.

    Rows reach the stateful operator one by one, so each late row is tested and reported
    itself; an aggregation would first merge late rows of equal times.  State holds only the
    last ``delay`` of event time.
    """
    return stream.select(time_col).withWatermark(time_col, delay).dropDuplicates([time_col])


def late_rows_report(
    spark: SparkSession, streams: dict[str, tuple[DataFrame, str]], out_dir: str, delay: str = "1 minute"
) -> DataFrame:
    """For each named ``(stream, time column)``: rows read, rows dropped as late and the
    watermark reached at the end.

    The streams run side by side, each to completion over the input available now; the
    more micro-batches the input arrives in, the more the watermark advances between them.
    """
    started = {
        name: start(
            watermarked_times(stream, time_col, delay),
            f"{out_dir}/{name}/out",
            f"{out_dir}/{name}/checkpoint",
            sink_format="noop",
        )
        for name, (stream, time_col) in streams.items()
    }
    rows = []
    for name, q in started.items():
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query for {name} failed: {q.exception()}")
        result = RunResult([as_dict(p) for p in q.recentProgress])
        rows.append((name, result.input_rows, result.rows_dropped_by_watermark, result.final_watermark))
    report = spark.createDataFrame(
        rows, "stream string, rows_read bigint, late_rows_dropped bigint, final_watermark string"
    )
    return report.withColumn("final_watermark", F.to_timestamp("final_watermark"))
