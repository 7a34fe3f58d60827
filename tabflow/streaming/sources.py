"""Stream readers with declared schemas.

File streams need a schema up front and follow a folder: every new file that appears
is read once, as recorded in the query's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the feeds.
NEWS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("news", T.StringType()),
        T.StructField("date_of_news", T.TimestampType()),
    ]
)
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("price_time", T.TimestampType()),
    ]
)
READING_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
# Columns of a message-topic record as the Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Microsecond timestamps with offset, for text files that must keep full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marker for NULL in CSV files, so an empty text stays an empty text: a private-use character that texts do not hold.
CSV_NULL = "\ue000"


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the Parquet table ``<base>/<name>.parquet``, one file or a folder of files, as a stream."""
    schema = spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema
    # A file stream refuses the path of a single file but takes a pattern that matches it.
    return parquet_stream(spark, os.path.join(base, f"{name}.parque[t]"), schema, max_files_per_trigger)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New text files in ``folder``, one row per line in ``value``."""
    return spark.readStream.text(folder)


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    null_value: str | None = CSV_NULL,
    timestamp_format: str = TIMESTAMP_FORMAT,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """New headed CSV files in ``folder`` under the declared ``schema``.

    Blanks around values are kept, ``null_value`` marks NULL (so an empty text stays
    empty), and timestamps are read with ``timestamp_format``.  ``multi_line`` allows
    quoted values with line breaks, at the cost of reading each file in one task.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("timestampFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def json_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    timestamp_format: str = TIMESTAMP_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New JSON-lines files in ``folder`` under the declared ``schema``."""
    reader = spark.readStream.schema(schema).option("timestampFormat", timestamp_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", **options
) -> DataFrame:
    """Subscribe to one Kafka topic from ``starting_offsets``.

    Needs the Spark Kafka connector on the classpath; the rows have :data:`TOPIC_SCHEMA`.
    Offsets are tracked in the query's checkpoint, so a restart resumes where it stopped.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )
