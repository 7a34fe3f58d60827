"""The input tables the jobs read, with their declared schemas.

Tables are stored as ``<folder>/<name>.parquet`` or, as exported, as headed CSV files
``<folder>/<name>.csv``; CSV is always read with the declared schema, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of each input table, as Spark DDL.
TABLE_SCHEMAS = {
    "sale_records": "item_id bigint, item_qty int, unit_price int, total_amount int, date_of_sale date, "
    "source_file string",
    "product_meta": "item_id bigint, product_name string, product_type string",
    "retail_orders": "row_id bigint, order_id string, order_date string, market string, segment string, "
    "category string, sub_category string, sales string, quantity int, discount double, profit string, "
    "returns string",
    "state_testing": "date date, state string, total_samples double, negative double, positive double",
    "equity_quotes": "symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint",
    "coin_quotes": "symbol string, date string, price string, open string, high string, low string, "
    "vol string, change_pct string",
    "text_lines": "file_name string, line_no int, value string",
    "news_feed": "ticker string, news string, date_of_news timestamp",
    "price_ticks": "ticker string, price string, price_time timestamp",
    "sensor_readings": "device_id string, temperature string, timestamp timestamp",
    "device_limits": "device_id string, max_temp string",
    "house_listings": "suburb string, address string, rooms bigint, dwelling_type string, price double, "
    "sale_method string, agent string, sale_date string, distance double, postcode bigint, "
    "bedroom2 double, bathroom double, car double, landsize double, building_area double, "
    "year_built double, council_area string, latitude double, longitude double, region_name string, "
    "property_count bigint",
}

# Columns of one sales export file: the sales table without the export name.
SALE_EXPORT_SCHEMA = "item_id bigint, item_qty int, unit_price int, total_amount int, date_of_sale date"


def load_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Table ``name`` from folder ``base``, stored as Parquet or as headed CSV."""
    if fmt == "parquet":
        return spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    if fmt == "csv":
        return spark.read.schema(TABLE_SCHEMAS[name]).option("header", True).csv(os.path.join(base, f"{name}.csv"))
    raise ValueError(f"unknown table format {fmt!r}")


def sales_from_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The sales table from export files (headed CSV without an export column).

    Each file is read with the declared export schema and tagged with its file name as
    ``source_file``; the exports are stacked by position, repeats kept.
    """
    parts = [
        spark.read.schema(SALE_EXPORT_SCHEMA).option("header", True).csv(p)
        .withColumn("source_file", F.lit(os.path.basename(p.rstrip("/"))))
        for p in paths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
