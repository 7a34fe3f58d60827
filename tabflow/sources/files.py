"""Batch file readers and writers.

CSV inference costs an extra pass over the data, so every reader takes an optional
declared schema; Parquet is the columnar format for everything stored between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Options under which CSV gives back the texts it was written from: blanks, quotes and backslashes stay, and null
#: (a private-use character that texts do not hold) and the empty text stay apart.
EXACT_TEXT = {
    "nullValue": "\ue000",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Headed CSV; types inferred when no ``schema`` is given (one extra pass)."""
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.options(**options).csv(path)


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Headed CSV with every column read as a string."""
    return spark.read.option("header", True).options(**options).csv(path)


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.parquet(*paths)


def read_text(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(list(paths))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing what ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: list[str] | None = None, **options) -> None:
    """Write CSV, replacing what ``path`` held; with ``partition_by``, as key=value folders."""
    writer = df.write.mode("overwrite").option("header", header).options(**options)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.csv(path)
