"""Land a feed of files in a Parquet table, exactly once across restarts.

The file source records which files each micro-batch read, and the Parquet sink
commits each batch's files in its own log, so stopping and restarting any number of
times neither loses nor repeats a row.  Readers of the landed table must read the
folder with Spark, which honours that log.  Keep a table and its checkpoint together:
the sink skips batch numbers it has already committed, so pointing a table at a new
checkpoint would skip the new checkpoint's first batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.streaming.runner import RunResult, run_available
from tabflow.streaming.sources import (
    NEWS_SCHEMA,
    PRICE_SCHEMA,
    READING_SCHEMA,
    csv_stream,
    json_stream,
)


def land(stream: DataFrame, table_path: str, checkpoint: str) -> RunResult:
    """Append every row of ``stream`` available now to the Parquet table at ``table_path``."""
    return run_available(stream, table_path, checkpoint, "append")


def land_news(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> RunResult:
    """JSON-lines news files (ticker, news, date_of_news) into a Parquet table."""
    return land(json_stream(spark, source_dir, NEWS_SCHEMA), table_path, checkpoint)


def land_prices(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> RunResult:
    """Headed CSV price files (ticker, price as text, price_time) into a Parquet table."""
    return land(csv_stream(spark, source_dir, PRICE_SCHEMA, multi_line=True), table_path, checkpoint)


def land_readings(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> RunResult:
    """Headed CSV sensor files (device_id, temperature as text, timestamp) into a Parquet table."""
    return land(csv_stream(spark, source_dir, READING_SCHEMA, multi_line=True), table_path, checkpoint)
