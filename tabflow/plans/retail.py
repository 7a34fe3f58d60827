"""Retail order export: cleaning and the monthly category profit report.

Input ``retail_orders``: one row per order line with text dates (month/day/year, mostly
unpadded) and currency text for sales and profit.  Parsing never fails a job: text that
does not parse becomes NULL and, in the cleaned table, is set aside as a reject.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.cleaning import money_amount, parse_date_unpadded
from tabflow.session import checkpointed, read_table, run_dir, stored
from tabflow.sources.files import EXACT_TEXT, write_csv

REPORT_KEYS = ["year", "month", "category", "sub_category"]


def orders_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "retail_orders")


def parse_orders(orders: DataFrame, strip: str = "$,") -> DataFrame:
    """Add ``order_day`` (date) and ``profit_amount`` (decimal(18,2)) parsed from the text;
    every character of ``strip`` is removed from the profit before it is read."""
    return orders.withColumns(
        {"order_day": parse_date_unpadded("order_date"), "profit_amount": money_amount("profit", strip)}
    )


CLEAN_COLUMNS = [
    "row_id", "order_id", "order_day", "year", "month", "category", "sub_category",
    "quantity", "profit_amount", "returns",
]
STATUS = "parse_status"


def _with_status(orders: DataFrame) -> DataFrame:
    """Parsed lines with year, month and ``parse_status``: 'parsed' or 'rejected'."""
    return parse_orders(orders).withColumns(
        {
            "year": F.year("order_day").cast("int"),
            "month": F.month("order_day").cast("int"),
            STATUS: F.when(
                F.col("order_day").isNotNull() & F.col("profit_amount").isNotNull(), F.lit("parsed")
            ).otherwise(F.lit("rejected")),
        }
    )


def retail_orders_cleaned(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into parsed lines and rejects.

    Returns ``(clean, rejects)``: lines whose date and profit both parse, with year and
    month of the order day, and the original lines where either does not.
    """
    parsed = _with_status(orders)
    clean = parsed.where(F.col(STATUS) == "parsed").select(*CLEAN_COLUMNS)
    rejects = parsed.where(F.col(STATUS) == "rejected").select(*orders.columns)
    return clean, rejects


def write_cleaned_orders(orders: DataFrame, path: str) -> None:
    """Write parsed lines and rejects in one pass, replacing ``path``.

    The table is partitioned by ``parse_status`` ('parsed' or 'rejected'), so the rejects
    are a separate folder and each reader below scans only its own partition.
    """
    raw = [c for c in orders.columns if c not in CLEAN_COLUMNS]
    table = _with_status(orders).select(*CLEAN_COLUMNS, *raw, STATUS)
    table.write.mode("overwrite").partitionBy(STATUS).parquet(path)


def read_cleaned_orders(spark: SparkSession, path: str) -> DataFrame:
    """The parsed lines of a table written by :func:`write_cleaned_orders`."""
    return spark.read.parquet(path).where(F.col(STATUS) == "parsed").select(*CLEAN_COLUMNS)


def read_rejected_orders(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rejected lines of a table written by :func:`write_cleaned_orders`, with ``columns``."""
    return spark.read.parquet(path).where(F.col(STATUS) == "rejected").select(*columns)


def run_retail_orders_cleaned(spark: SparkSession, base: str) -> DataFrame:
    """The parsed lines; the rejected ones lie beside them in the run's folder."""
    path = run_dir(spark, "retail_orders_cleaned")
    write_cleaned_orders(orders_table(spark, base), path)
    return read_cleaned_orders(spark, path)


# Text forms accepted by the parsers: one- or two-digit month and day with a four-digit
# year, and a plain decimal once '$', ',' and surrounding blanks are removed.
_DUCKDB_PARSED_ORDERS = r"""
SELECT *,
  CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
       THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_day,
  CASE WHEN regexp_matches(trim(replace(replace(profit, '$', ''), ',', '')), '^[+-]?[0-9]+(\.[0-9]+)?$')
       THEN CAST(trim(replace(replace(profit, '$', ''), ',', '')) AS DECIMAL(18,2)) END AS profit_amount
FROM retail_orders
"""

RETAIL_ORDERS_CLEANED_SQL = f"""
SELECT row_id, order_id, order_day, CAST(year(order_day) AS INTEGER) AS year,
       CAST(month(order_day) AS INTEGER) AS month, category, sub_category, quantity,
       profit_amount, returns
FROM ({_DUCKDB_PARSED_ORDERS})
WHERE order_day IS NOT NULL AND profit_amount IS NOT NULL
"""


def monthly_category_profit(orders: DataFrame, keep_returns: str = "No", strip: str = "$,", floats: bool = False) -> DataFrame:
    """Quantity sold and profit per (year, month, category, sub_category) for kept lines.

    Only lines whose ``returns`` text equals ``keep_returns`` count.  A line whose date
    does not parse stays with NULL year and month; a profit that does not parse adds
    nothing.  Profit is summed exactly as decimal, rounded half up to two places and
    returned as double; with ``floats`` each profit is taken as the nearest 32-bit number
    instead and the sum is not rounded.  Rows are sorted by the four keys, NULLs first.
    """
    kept = parse_orders(orders.where(F.col("returns") == keep_returns), strip)
    profit = F.sum(F.col("profit_amount").cast("float").cast("double")) if floats else F.round(F.sum("profit_amount"), 2).cast("double")
    report = kept.groupBy(
        F.year("order_day").cast("int").alias("year"),
        F.month("order_day").cast("int").alias("month"),
        "category",
        "sub_category",
    ).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        profit.alias("total_profit"),
    )
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in REPORT_KEYS])


def write_monthly_category_profit(report: DataFrame, path: str) -> None:
    """Write the report as headerless CSV in ``year=/month=`` folders.

    Every run replaces the whole output folder, including partitions the new report no
    longer has (static overwrite, set on this write only).
    """
    write_csv(report, path, header=False, partition_by=["year", "month"], **EXACT_TEXT)


def read_monthly_category_profit(spark: SparkSession, path: str) -> DataFrame:
    """The report as :func:`write_monthly_category_profit` stored it."""
    stored = "category string, sub_category string, total_quantity_sold bigint, total_profit double, year int, month int"
    return spark.read.schema(stored).options(multiLine=True, **EXACT_TEXT).csv(path)


def yearly_category_profit(monthly: DataFrame) -> DataFrame:
    """Quantity and profit per year and category, with the change on the calendar year before.

    ``profit_change`` is null if the category has no row for the year before.  Each window
    holds one category's years.
    """
    dated = monthly.where(F.col("year").isNotNull())
    yearly = dated.groupBy("year", "category").agg(
        F.sum("total_quantity_sold").alias("quantity"),
        F.sum(F.col("total_profit").cast("decimal(28,2)")).cast("decimal(28,2)").alias("profit"),
    )
    year_before = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    change = F.col("profit") - F.first("profit").over(year_before)
    return yearly.withColumn("profit_change", change.cast("decimal(28,2)"))


def _written_profit(spark: SparkSession, base: str, floats: bool) -> DataFrame:
    """The monthly report, written as CSV folders of a new run and returned."""
    report = checkpointed(monthly_category_profit(orders_table(spark, base), floats=floats))
    write_monthly_category_profit(report, run_dir(spark, "monthly_category_profit"))
    return report


def run_yearly_category_profit(spark: SparkSession, base: str) -> DataFrame:
    """The yearly report from a monthly report stored for this run."""
    path = run_dir(spark, "monthly_category_profit")
    write_monthly_category_profit(monthly_category_profit(orders_table(spark, base)), path)
    return yearly_category_profit(read_monthly_category_profit(spark, path))


def run_monthly_category_profit(spark: SparkSession, base: str) -> DataFrame:
    return _written_profit(spark, base, floats=False)


def run_monthly_category_profit_float(spark: SparkSession, base: str) -> DataFrame:
    return _written_profit(spark, base, floats=True)


MONTHLY_CATEGORY_PROFIT_SQL = f"""
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       category, sub_category,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(ROUND(SUM(profit_amount), 2) AS DOUBLE) AS total_profit
FROM ({_DUCKDB_PARSED_ORDERS}) WHERE returns = 'No'
GROUP BY 1, 2, 3, 4
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""

MONTHLY_CATEGORY_PROFIT_FLOAT_SQL = MONTHLY_CATEGORY_PROFIT_SQL.replace(
    "ROUND(SUM(profit_amount), 2)", "SUM(CAST(CAST(profit_amount AS FLOAT) AS DOUBLE))"
)

YEARLY_CATEGORY_PROFIT_SQL = f"""
WITH yearly AS (
  SELECT year, category, CAST(SUM(total_quantity_sold) AS BIGINT) AS quantity,
         CAST(SUM(CAST(total_profit AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS profit
  FROM ({MONTHLY_CATEGORY_PROFIT_SQL}) WHERE year IS NOT NULL GROUP BY ALL)
SELECT y.*, CAST(y.profit - b.profit AS DECIMAL(28,2)) AS profit_change
FROM yearly y LEFT JOIN yearly b ON b.year = y.year - 1 AND b.category IS NOT DISTINCT FROM y.category
"""

# ---------------------------------------------------------------- baskets


def frequently_bought_together(orders: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or more sub-categories that at least ``percent`` of 100 orders hold together.

    An order's basket is the set of its lines' sub-categories, in lower case and without
    surrounding blanks; orders without any do not count.  ``support`` is the share of orders
    that hold the whole set, and ``lift`` how many times more that is than if its members
    were bought independently.
    """
    lines = orders.select("order_id", F.lower(F.trim("sub_category")).alias("item")).where(F.col("item") != "")
    baskets = stored(lines.groupBy("order_id").agg(F.collect_set("item").alias("items")), "baskets")
    total = baskets.count()
    # Half an order below the least count, so that no rounding of the share moves the limit.
    least = -(-total * percent // 100)
    growth = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / max(total, 1)))
    sets = stored(growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("sub_categories"), F.col("freq").alias("orders")), "frequent_sets")
    single = sets.where(F.size("sub_categories") == 1).select(F.col("sub_categories")[0].alias("item"), (F.col("orders") / total).alias("share"))
    members = sets.where(F.size("sub_categories") > 1).select("*", F.explode("sub_categories").alias("item")).join(single, "item")
    by_chance = members.groupBy("sub_categories", "orders").agg(F.product("share").alias("chance"))
    support = F.col("orders") / total
    return by_chance.select("sub_categories", "orders", support.alias("support"), (support / F.col("chance")).alias("lift"))


def run_frequently_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return frequently_bought_together(orders_table(spark, base))


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT order_id, lower(trim(sub_category)) AS item FROM retail_orders WHERE trim(sub_category) <> ''),
baskets AS (SELECT list_sort(list(item)) AS b FROM items GROUP BY order_id),
masks AS (SELECT b, unnest(range(1, CAST(1 << len(b) AS BIGINT))) AS mask FROM baskets),
sets AS (SELECT list_filter(b, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS s FROM masks),
counted AS (SELECT s, COUNT(*) AS orders, (SELECT COUNT(*) FROM baskets) AS total FROM sets GROUP BY s),
frequent AS (SELECT * FROM counted WHERE 100 * orders >= total),
members AS (SELECT s, orders, total, unnest(s) AS item FROM frequent WHERE len(s) > 1)
SELECT m.s AS sub_categories, m.orders, m.orders / m.total AS support, m.orders / m.total / product(f.orders / f.total) AS lift
FROM members m JOIN frequent f ON f.s = [m.item]
GROUP BY m.s, m.orders, m.total
"""
