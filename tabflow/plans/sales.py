"""Sales analytics over two sales exports and a product catalogue.

Inputs: ``sale_records`` (item_id, item_qty, unit_price, total_amount, date_of_sale,
source_file naming the export) and ``product_meta`` (item_id, product_name,
product_type).  Catalogue joins are plain equi-joins: Spark broadcasts the catalogue
when its measured size is under the broadcast threshold and otherwise runs a sort-merge
join whose hot partitions adaptive execution splits.  Joins that only test for a match
reduce the other side to distinct keys first, and reports that only need sums per item
(revenue per type or month, the cube) aggregate the sales before joining the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.cleaning import line_amounts, safe_ratio
from tabflow.operators.joins import (
    rows_per_match,
    rows_with_match,
    rows_without_match,
    rows_without_match_outer_form,
)
from tabflow.operators.numbering import global_row_number, parts_for
from tabflow.operators.ranking import rank_within, top_k
from tabflow.session import checkpointed, read_table, run_dir, table_path
from tabflow.streaming.jobs import busy_keys

FIRST_EXPORT = "sales_1.csv"
SECOND_EXPORT = "sales_2.csv"
SALE_COLUMNS = ["item_id", "item_qty", "unit_price", "total_amount", "date_of_sale"]

# The sales record type: every field required, bound by name.
SALE_RECORD = T.StructType(
    [
        T.StructField("item_id", T.LongType(), False),
        T.StructField("item_qty", T.IntegerType(), False),
        T.StructField("unit_price", T.IntegerType(), False),
        T.StructField("total_amount", T.IntegerType(), False),
        T.StructField("date_of_sale", T.DateType(), False),
    ]
)

# Declared schema of the stored sales table: the record fields plus the export name.
SALE_TABLE_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in SALE_RECORD.fields]
    + [T.StructField("source_file", T.StringType(), True)]
)


def sales_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sale_records")


def catalogue_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_meta")


def export_rows(sales: DataFrame, export: str = FIRST_EXPORT) -> DataFrame:
    """Rows of one export; the filter is pushed into the Parquet scan."""
    return sales.where(F.col("source_file") == export)


# ---------------------------------------------------------------- line arithmetic


def with_line_amounts(sales: DataFrame) -> DataFrame:
    """Each sale line with ``actual_total`` (quantity × price) and ``discount``, in bigint."""
    actual_total, discount = line_amounts("item_qty", "unit_price", "total_amount")
    return sales.withColumns({"actual_total": actual_total, "discount": discount})


def discount_summary(sales: DataFrame) -> DataFrame:
    """One row: amount paid, discount given and discount as a fraction of the amount paid.

    ``pct_total`` is a fraction relative to the amount paid, not to the list total, and
    NULL when nothing was paid.
    """
    lines = with_line_amounts(sales)
    totals = lines.agg(
        F.sum("total_amount").cast("bigint").alias("total_amount_sum"),
        F.sum("discount").cast("bigint").alias("discount_sum"),
    )
    return totals.withColumn("pct_total", safe_ratio("discount_sum", "total_amount_sum"))


def run_discount_summary(spark: SparkSession, base: str) -> DataFrame:
    return discount_summary(export_rows(sales_table(spark, base)))


def run_sales_line_amounts(spark: SparkSession, base: str) -> DataFrame:
    return with_line_amounts(sales_table(spark, base))


DISCOUNT_SUMMARY_SQL = """
SELECT CAST(SUM(total_amount) AS BIGINT) AS total_amount_sum,
       CAST(SUM(CAST(item_qty AS BIGINT) * unit_price - total_amount) AS BIGINT) AS discount_sum,
       CASE WHEN SUM(total_amount) = 0 THEN NULL
            ELSE CAST(SUM(CAST(item_qty AS BIGINT) * unit_price - total_amount) AS DOUBLE)
                 / CAST(SUM(total_amount) AS DOUBLE) END AS pct_total
FROM sale_records WHERE source_file = 'sales_1.csv'
"""

SALES_LINE_AMOUNTS_SQL = """
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale, source_file,
       CAST(item_qty AS BIGINT) * CAST(unit_price AS BIGINT) AS actual_total,
       CAST(item_qty AS BIGINT) * CAST(unit_price AS BIGINT) - total_amount AS discount
FROM sale_records
"""

# ---------------------------------------------------------------- stacking and typing


def stack_exports(spark: SparkSession, path: str, exports=(FIRST_EXPORT, SECOND_EXPORT)) -> DataFrame:
    """All exports of the stored sales table, read with the declared schema, duplicates kept.

    The exports share one table, so a single scan keeps the rows of every listed export:
    the same rows as stacking one read per export, without reading the table twice.
    Exports kept as separate files are stacked with
    :func:`tabflow.sources.tables.sales_from_exports`.
    """
    rows = spark.read.schema(SALE_TABLE_SCHEMA).parquet(path)
    return stack_exports_of(rows, exports)


def stack_exports_of(sales: DataFrame, exports=(FIRST_EXPORT, SECOND_EXPORT)) -> DataFrame:
    """The rows of the listed exports of a sales table, in the record's columns."""
    return sales.where(F.col("source_file").isin(list(exports))).select(*SALE_COLUMNS)


def write_stacked_exports(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Stack the exports, write them as Parquet (replacing ``out_path``) and read them back."""
    stack_exports(spark, path).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_sales_exports_union(spark: SparkSession, base: str) -> DataFrame:
    return write_stacked_exports(
        spark, table_path(base, "sale_records"), run_dir(spark, "sales_exports_union")
    )


SALES_EXPORTS_UNION_SQL = """
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale FROM sale_records
WHERE source_file = 'sales_1.csv'
UNION ALL
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale FROM sale_records
WHERE source_file = 'sales_2.csv'
"""


def conform_to_record(df: DataFrame, record: T.StructType = SALE_RECORD) -> tuple[DataFrame, DataFrame]:
    """Bind ``df`` to ``record`` by column name.

    Fails when a field is missing or its column cannot be widened to the field's type
    without loss.  Returns ``(valid, invalid)``: rows with every required field set, in
    record order with extra columns dropped, and the rows with a NULL in a required field.
    """
    by_name = {f.name.lower(): f for f in df.schema.fields}
    for field in record.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise ValueError(f"column {field.name!r} of the record type is missing")
        if not _widens(found.dataType, field.dataType):
            raise TypeError(
                f"column {field.name!r} has type {found.dataType.simpleString()}, "
                f"which cannot hold {field.dataType.simpleString()}"
            )
    bound = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in record.fields])
    required = [f.name for f in record.fields if not f.nullable]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return bound.where(complete), bound.where(~complete)


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    s, d = _INTEGRAL_RANK.get(type(src)), _INTEGRAL_RANK.get(type(dst))
    if s and d:
        return s <= d
    if isinstance(dst, T.DoubleType):
        return isinstance(src, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType))
    return False


def typed_sales_filter(sales: DataFrame, min_price: int = 10) -> tuple[DataFrame, DataFrame]:
    """Sales bound to the record type with ``unit_price > min_price``, and the invalid rows."""
    valid, invalid = conform_to_record(sales)
    return valid.where(F.col("unit_price") > min_price), invalid


def run_typed_sales_filter(spark: SparkSession, base: str) -> DataFrame:
    """The valid rows above the price; the invalid ones are set aside in the run's folder."""
    typed, invalid = typed_sales_filter(export_rows(sales_table(spark, base)))
    invalid.write.parquet(run_dir(spark, "typed_sales_invalid"))
    return typed


TYPED_SALES_FILTER_SQL = """
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale FROM sale_records
WHERE source_file = 'sales_1.csv' AND item_id IS NOT NULL AND item_qty IS NOT NULL
  AND unit_price IS NOT NULL AND total_amount IS NOT NULL AND date_of_sale IS NOT NULL
  AND unit_price > 10
"""

# ---------------------------------------------------------------- catalogue joins


def sales_with_products(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each sale paired with every catalogue row of its item; unmatched sales drop out."""
    return sales.join(catalogue, "item_id", "inner").select(
        "item_id", "product_name", "product_type", "item_qty", "unit_price", "total_amount", "date_of_sale"
    )


def run_sales_with_products(spark: SparkSession, base: str) -> DataFrame:
    return sales_with_products(sales_table(spark, base), catalogue_table(spark, base))


SALES_WITH_PRODUCTS_SQL = """
SELECT s.item_id, p.product_name, p.product_type, s.item_qty, s.unit_price, s.total_amount, s.date_of_sale
FROM sale_records s JOIN product_meta p ON s.item_id = p.item_id
"""


def revenue_by_product_type(sales: DataFrame, catalogue: DataFrame, min_price: int = 1) -> DataFrame:
    """Amount paid per product type (exact text, NULL a group) for lines priced above ``min_price``.

    Sales are summed per item before the catalogue join, so the join sees one row per item
    rather than one per sale line; a twice-listed item still counts twice, and an item
    whose amounts are all NULL still forms its type's group with a NULL sum.
    """
    per_item = (
        sales.where(F.col("unit_price") > min_price)
        .groupBy("item_id")
        .agg(F.sum("total_amount").alias("paid"))
    )
    return (
        per_item.join(catalogue, "item_id", "inner")
        .groupBy("product_type")
        .agg(F.sum("paid").cast("bigint").alias("revenue"))
    )


def run_revenue_by_product_type(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_product_type(sales_table(spark, base), catalogue_table(spark, base))


REVENUE_BY_PRODUCT_TYPE_SQL = """
SELECT p.product_type, CAST(SUM(s.total_amount) AS BIGINT) AS revenue
FROM sale_records s JOIN product_meta p ON s.item_id = p.item_id
WHERE s.unit_price > 1
GROUP BY p.product_type
"""


def monthly_revenue_by_product_type(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Amount paid, quantity and line count per (year, month, product type).

    Sales are first summed per (item, year, month), with partial sums per task, so the
    catalogue join and the final shuffle handle distinct item-months, not sale lines.
    """
    per_item_month = sales.groupBy(
        "item_id",
        F.year("date_of_sale").cast("int").alias("year"),
        F.month("date_of_sale").cast("int").alias("month"),
    ).agg(
        F.sum("total_amount").alias("paid"),
        F.sum("item_qty").alias("qty"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        per_item_month.join(catalogue.select("item_id", "product_type"), "item_id", "inner")
        .groupBy("year", "month", "product_type")
        .agg(
            F.sum("paid").cast("bigint").alias("revenue"),
            F.sum("qty").cast("bigint").alias("quantity"),
            F.sum("n").cast("bigint").alias("lines"),
        )
    )


def run_monthly_revenue_by_product_type(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_by_product_type(sales_table(spark, base), catalogue_table(spark, base))


MONTHLY_REVENUE_BY_PRODUCT_TYPE_SQL = """
SELECT CAST(year(s.date_of_sale) AS INTEGER) AS year, CAST(month(s.date_of_sale) AS INTEGER) AS month,
       p.product_type, CAST(SUM(s.total_amount) AS BIGINT) AS revenue,
       CAST(SUM(s.item_qty) AS BIGINT) AS quantity, COUNT(*) AS lines
FROM sale_records s JOIN product_meta p ON s.item_id = p.item_id
GROUP BY 1, 2, 3
"""


def run_products_sold_per_sale(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows repeated once per first-export sale of the item (outer-join form)."""
    return rows_per_match(catalogue_table(spark, base), export_rows(sales_table(spark, base)), "item_id")


def run_products_sold(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows with at least one first-export sale, each as often as listed."""
    return rows_with_match(catalogue_table(spark, base), export_rows(sales_table(spark, base)), "item_id")


def run_products_unsold(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows without a first-export sale."""
    return rows_without_match(catalogue_table(spark, base), export_rows(sales_table(spark, base)), "item_id")


def run_products_unsold_outer_form(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows without a first-export sale, as a left join with a NULL test."""
    return rows_without_match_outer_form(
        catalogue_table(spark, base), export_rows(sales_table(spark, base)), "item_id"
    )


def run_sales_orphan_items(spark: SparkSession, base: str) -> DataFrame:
    """Sale rows whose item is missing from the catalogue."""
    return rows_without_match(sales_table(spark, base), catalogue_table(spark, base), "item_id")


PRODUCTS_SOLD_PER_SALE_SQL = """
SELECT p.item_id, p.product_name, p.product_type
FROM product_meta p JOIN sale_records s ON p.item_id = s.item_id
WHERE s.source_file = 'sales_1.csv'
"""

PRODUCTS_SOLD_SQL = """
SELECT p.item_id, p.product_name, p.product_type FROM product_meta p
WHERE EXISTS (SELECT 1 FROM sale_records s WHERE s.source_file = 'sales_1.csv' AND s.item_id = p.item_id)
"""

PRODUCTS_UNSOLD_SQL = """
SELECT p.item_id, p.product_name, p.product_type FROM product_meta p
WHERE NOT EXISTS (SELECT 1 FROM sale_records s WHERE s.source_file = 'sales_1.csv' AND s.item_id = p.item_id)
"""

PRODUCTS_UNSOLD_OUTER_FORM_SQL = """
SELECT p.item_id, p.product_name, p.product_type
FROM product_meta p
LEFT JOIN (SELECT item_id FROM sale_records WHERE source_file = 'sales_1.csv') s ON p.item_id = s.item_id
WHERE s.item_id IS NULL
"""

SALES_ORPHAN_ITEMS_SQL = """
SELECT s.* FROM sale_records s
WHERE NOT EXISTS (SELECT 1 FROM product_meta p WHERE p.item_id = s.item_id)
"""


def product_coverage_sql(
    spark: SparkSession, catalogue: DataFrame, sales: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Catalogue coverage stated in Spark SQL over the two tables.

    Returns ``(sold_per_sale, sold, unsold_outer_form, unsold)``: the outer join filtered
    to matches, the semi join, the outer join with a NULL test, and the anti join.  The
    tables are passed as DataFrame parameters, so no view is registered in the session.
    """
    args = {"catalogue": catalogue, "sales": sales.select("item_id")}
    cols = "c.item_id, c.product_name, c.product_type"
    sold_per_sale = spark.sql(
        f"SELECT {cols} FROM {{catalogue}} c LEFT JOIN {{sales}} s ON c.item_id = s.item_id "
        "WHERE s.item_id IS NOT NULL",
        **args,
    )
    sold = spark.sql(f"SELECT {cols} FROM {{catalogue}} c LEFT SEMI JOIN {{sales}} s ON c.item_id = s.item_id", **args)
    unsold_outer = spark.sql(
        f"SELECT {cols} FROM {{catalogue}} c "
        "LEFT JOIN (SELECT DISTINCT item_id FROM {sales}) s ON c.item_id = s.item_id WHERE s.item_id IS NULL",
        **args,
    )
    unsold = spark.sql(f"SELECT {cols} FROM {{catalogue}} c LEFT ANTI JOIN {{sales}} s ON c.item_id = s.item_id", **args)
    return sold_per_sale, sold, unsold_outer, unsold


def run_product_coverage_sql(spark: SparkSession, base: str) -> DataFrame:
    """The rows of all four forms together; ``form`` names the one a row comes from."""
    forms = product_coverage_sql(spark, catalogue_table(spark, base), export_rows(sales_table(spark, base)))
    names = ("sold_outer", "sold_semi", "unsold_outer", "unsold_anti")
    told = [df.select(F.lit(name).alias("form"), "*") for name, df in zip(names, forms)]
    return told[0].union(told[1]).union(told[2]).union(told[3])


PRODUCT_COVERAGE_SQL = f"""
SELECT 'sold_outer' AS form, * FROM ({PRODUCTS_SOLD_PER_SALE_SQL})
UNION ALL SELECT 'sold_semi', * FROM ({PRODUCTS_SOLD_SQL})
UNION ALL SELECT 'unsold_outer', * FROM ({PRODUCTS_UNSOLD_OUTER_FORM_SQL})
UNION ALL SELECT 'unsold_anti', * FROM ({PRODUCTS_UNSOLD_SQL})
"""


def products_excluding_types(
    catalogue: DataFrame, excluded=("Kitchen", "Toys"), null_as: str = "unknown"
) -> DataFrame:
    """Catalogue rows whose type is not in ``excluded`` (exact text); NULL types count as ``null_as``."""
    kind = F.coalesce(F.col("product_type"), F.lit(null_as))
    if not excluded:
        return catalogue
    return catalogue.where(~kind.isin(list(excluded)))


def run_products_excluding_types(spark: SparkSession, base: str) -> DataFrame:
    return products_excluding_types(catalogue_table(spark, base))


PRODUCTS_EXCLUDING_TYPES_SQL = """
SELECT item_id, product_name, product_type FROM product_meta
WHERE COALESCE(product_type, 'unknown') NOT IN ('Kitchen', 'Toys')
"""

# ---------------------------------------------------------------- ranking and numbering


def daily_sales_rank(sales: DataFrame) -> DataFrame:
    """Each sale with ``date_wise_rank``: its rank by amount paid among sales of its day."""
    rows = sales.select(*SALE_COLUMNS)
    return rank_within(rows, ["date_of_sale"], "total_amount", "date_wise_rank")


def run_daily_sales_rank(spark: SparkSession, base: str) -> DataFrame:
    return daily_sales_rank(export_rows(sales_table(spark, base)))


DAILY_SALES_RANK_SQL = """
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale,
       CAST(RANK() OVER (PARTITION BY date_of_sale ORDER BY total_amount ASC NULLS FIRST) AS INTEGER)
         AS date_wise_rank
FROM sale_records WHERE source_file = 'sales_1.csv'
"""


def sales_row_numbers(sales: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sales numbered 1..n over the whole input in ``item_id`` order.

    Rows sharing an item are ordered by their other columns, so the numbering does not
    depend on partitioning; see :func:`tabflow.operators.numbering.global_row_number`.
    """
    rows = sales.select(*SALE_COLUMNS)
    return global_row_number(rows, ["item_id"], "row_number", num_partitions)


def run_sales_row_numbers(spark: SparkSession, base: str) -> DataFrame:
    return sales_row_numbers(export_rows(sales_table(spark, base)))


# Ties on item_id are broken by the remaining columns, ascending with NULLs first.
SALES_ROW_NUMBERS_SQL = """
SELECT item_id, item_qty, unit_price, total_amount, date_of_sale,
       ROW_NUMBER() OVER (ORDER BY item_id ASC NULLS FIRST, item_qty ASC NULLS FIRST,
                          unit_price ASC NULLS FIRST, total_amount ASC NULLS FIRST,
                          date_of_sale ASC NULLS FIRST) AS row_number
FROM sale_records WHERE source_file = 'sales_1.csv'
"""


def top_items_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest amount paid; NULL revenue last, ties by smaller id."""
    per_item = sales.groupBy("item_id").agg(F.sum("total_amount").cast("bigint").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("item_id").asc_nulls_first()]
    ranked = top_k(per_item, order, k, "position")
    return ranked.select(F.col("position").cast("int"), "item_id", "revenue")


def run_top_items_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return top_items_by_revenue(sales_table(spark, base))


TOP_ITEMS_BY_REVENUE_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, item_id ASC) AS INTEGER) AS position,
         item_id, revenue
  FROM (SELECT item_id, CAST(SUM(total_amount) AS BIGINT) AS revenue FROM sale_records GROUP BY item_id)
) WHERE position <= 10
"""

# ---------------------------------------------------------------- overlapping exports


def reconciled_sales(sales: DataFrame) -> DataFrame:
    """Each distinct sale line with ``times``: how often the export that holds it most often has it.

    The exports overlap, so a line that both hold is one sale, while a line that one export
    repeats was sold that many times.  Exporting a whole file again changes nothing.
    Equal lines are dealt to one of as many tasks as the number of rows asks for, where both counts are made.
    """
    per_export = sales.repartition(parts_for(sales), *SALE_COLUMNS).groupBy(*SALE_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("times"))
    return per_export.groupBy(*SALE_COLUMNS).agg(F.max("times").alias("times"))


def settled_types(catalogue: DataFrame) -> DataFrame:
    """One ``product_type`` per item: lower case, without surrounding blanks, the first in code-point order."""
    told = F.lower(F.trim("product_type"))
    return catalogue.groupBy("item_id").agg(F.min(F.when(told != "", told)).alias("product_type"))


def reconciled_revenue_by_type(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sale lines and amount paid per product type over both exports, lines exported twice counted once.

    Items without a type or missing from the catalogue count under null.  Lines are summed
    per item before the catalogue join, so a busy item is one row there.
    """
    per_item = reconciled_sales(sales).groupBy("item_id").agg(
        F.sum("times").alias("lines"), F.sum(F.col("total_amount").cast("bigint") * F.col("times")).alias("revenue")
    )
    typed = per_item.join(settled_types(catalogue), "item_id", "left")
    return typed.groupBy("product_type").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def run_reconciled_revenue_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reconciled_revenue_by_type(sales_table(spark, base), catalogue_table(spark, base))


RECONCILED_REVENUE_BY_TYPE_SQL = """
WITH per_export AS (
  SELECT item_id, item_qty, unit_price, total_amount, date_of_sale, COUNT(*) AS times FROM sale_records
  GROUP BY item_id, item_qty, unit_price, total_amount, date_of_sale, source_file),
lines AS (SELECT * EXCLUDE (times), MAX(times) AS times FROM per_export GROUP BY ALL),
types AS (
  SELECT item_id, MIN(NULLIF(lower(trim(product_type, ' ')), '')) AS product_type FROM product_meta GROUP BY 1)
SELECT t.product_type, CAST(SUM(times) AS BIGINT) AS lines, CAST(SUM(total_amount * times) AS BIGINT) AS revenue
FROM lines l LEFT JOIN types t ON l.item_id = t.item_id
GROUP BY 1
"""

# ---------------------------------------------------------------- cube


def sales_cube(enriched: DataFrame) -> DataFrame:
    """Sums of every numeric sale column by product name × sale date with all subtotals.

    ``grouping_id`` tells subtotal NULLs (1: date rolled up, 2: name rolled up, 3: grand
    total) from NULLs in the data.  The subtotals are summed from the sums per name and
    date; the grand total is a global aggregate and exists even for an empty input.
    """
    parts = parts_for(enriched)
    return _cube(_summed(enriched.withColumns(_summands()), parts, "product_name", "date_of_sale"), parts)


_SUMS = {"item_id_sum": "decimal(38,0)", "item_qty_sum": "bigint", "unit_price_sum": "bigint", "total_amount_sum": "bigint"}


def _summands() -> dict[str, Column]:
    """The numeric sale columns under the names and types of their sums."""
    return {name: F.col(name.removesuffix("_sum")).cast(kind) for name, kind in _SUMS.items()}


def _sums() -> list[Column]:
    return [F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()]


def _summed(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """The sums per ``keys``, whose rows are dealt over ``parts`` tasks first, so that none holds more groups as the table grows."""
    return rows.repartition(parts, *keys).groupBy(*keys).agg(*_sums())


def _cube(daily: DataFrame, parts: int) -> DataFrame:
    """Grouping sets (name, date), (name) and (date), plus the grand total, from the sums per name and date.

    The grand total is a global aggregate, which gives exactly one row even for an empty
    input, where a cube's empty grouping set would give none.  The result is sorted by name
    over ``parts`` ranges.
    """
    dims = ["product_name", "date_of_sale"]
    daily = checkpointed(daily)  # every level starts from these sums
    subtotals = daily.groupingSets([dims[:1], dims[1:]], *dims).agg(F.grouping_id().cast("int").alias("grouping_id"), *_sums())
    total = daily.agg(*_sums()).select(
        F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("date").alias("date_of_sale"), F.lit(3).alias("grouping_id"), *_SUMS
    )
    levels = daily.select(*dims, F.lit(0).alias("grouping_id"), *_SUMS).unionByName(subtotals).unionByName(total)
    by_name = F.col("product_name").asc_nulls_first()
    return levels.repartitionByRange(parts, by_name).sortWithinPartitions(by_name)


def _dealt_by_item(sales: DataFrame, catalogue: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Sales and catalogue dealt alike over ``parts`` tasks by item and ``slice``.

    An item with more than a thousandth of the sales has its days dealt over several slices,
    and its catalogue rows are repeated for each; all others have one.
    """
    busy = F.broadcast(busy_keys(sales, "item_id", 1000))  # fewer than a thousand rows at any size
    splits = F.coalesce("splits", F.lit(1).cast("long"))
    sliced = sales.join(busy, "item_id", "left").withColumn("slice", F.pmod(F.xxhash64("date_of_sale"), splits)).drop("splits")
    repeated = catalogue.join(busy, "item_id", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), splits - 1))).drop("splits")
    return sliced.repartition(parts, "item_id", "slice"), repeated.repartition(parts, "item_id", "slice")


def sales_cube_from_tables(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """:func:`sales_cube` of the enriched sales, with sales summed per (item, day) before
    the catalogue join and per (name, day) after it, so the join sees item-days and the
    cube name-days rather than sale lines.  Sums of sums equal the sums, NULL handling included.

    Every step is dealt over as many tasks as the number of sale lines asks for.  The sums per
    item and day and the join share one deal of the sale lines, over twice as many tasks because
    each holds what both need."""
    parts = parts_for(sales)
    lines, named = _dealt_by_item(
        sales.select("item_id", "date_of_sale", "item_qty", "unit_price", "total_amount"), catalogue.select("item_id", "product_name"), 2 * parts
    )
    per_item_day = lines.withColumns(_summands()).groupBy("item_id", "slice", "date_of_sale").agg(*_sums())
    return _cube(_summed(per_item_day.join(named, ["item_id", "slice"]), parts, "product_name", "date_of_sale"), parts)


def run_sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return sales_cube_from_tables(sales_table(spark, base), catalogue_table(spark, base))


SALES_CUBE_SQL = """
SELECT p.product_name, s.date_of_sale,
       CAST(GROUPING(p.product_name, s.date_of_sale) AS INTEGER) AS grouping_id,
       CAST(SUM(s.item_id) AS DECIMAL(38,0)) AS item_id_sum,
       CAST(SUM(s.item_qty) AS BIGINT) AS item_qty_sum,
       CAST(SUM(s.unit_price) AS BIGINT) AS unit_price_sum,
       CAST(SUM(s.total_amount) AS BIGINT) AS total_amount_sum
FROM sale_records s JOIN product_meta p ON s.item_id = p.item_id
GROUP BY CUBE (p.product_name, s.date_of_sale)
ORDER BY p.product_name NULLS FIRST
"""

# ---------------------------------------------------------------- materialised copy


def item_revenue(enriched: DataFrame) -> DataFrame:
    """Amount paid per item."""
    return enriched.groupBy("item_id").agg(F.sum("total_amount").cast("bigint").alias("revenue"))


def _fingerprint_exprs(columns: list[str]) -> list:
    """Order-independent summary of a table: row count and sums of row hashes and amounts."""
    h = F.xxhash64(*[F.col(c) for c in columns])
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(38,0)")).alias("row_hash_sum"),
        F.sum(F.col("total_amount").cast("decimal(38,0)")).alias("amount_sum"),
    ]


def materialized_item_revenue(enriched: DataFrame, path: str, verify: bool = True) -> DataFrame:
    """Write the enriched sales to Parquet at ``path`` (replacing it), read them back and
    total the amount paid per item from the stored copy.

    With ``verify`` the live rows are fingerprinted while they are written (an observed
    metric of the write itself, so the join is not run twice) and the stored copy is
    fingerprinted from the files; any difference raises.  Equal rows give equal item
    totals, so the stored and live totals agree.
    """
    spark = enriched.sparkSession
    if verify:
        live = Observation("live_enriched_sales")
        enriched.observe(live, *_fingerprint_exprs(enriched.columns)).write.mode("overwrite").parquet(path)
        stored_rows = spark.read.parquet(path)
        stored = stored_rows.agg(*_fingerprint_exprs(enriched.columns)).collect()[0].asDict()
        if live.get != stored:
            raise RuntimeError(f"stored copy at {path} does not reproduce the live rows: {live.get} != {stored}")
    else:
        enriched.write.mode("overwrite").parquet(path)
    return item_revenue(spark.read.parquet(path))


def run_materialized_item_revenue(spark: SparkSession, base: str) -> DataFrame:
    return materialized_item_revenue(
        run_sales_with_products(spark, base), run_dir(spark, "materialized_item_revenue")
    )


MATERIALIZED_ITEM_REVENUE_SQL = """
SELECT s.item_id, CAST(SUM(s.total_amount) AS BIGINT) AS revenue
FROM sale_records s JOIN product_meta p ON s.item_id = p.item_id
GROUP BY s.item_id
"""

# ---------------------------------------------------------------- approximate aggregates


def item_amount_quantiles(enriched: DataFrame, accuracy: int = 10000, method: str = "sketch") -> DataFrame:
    """Median and 90th percentile of the amount paid per product type.

    ``method="sketch"``: ``percentile_approx`` merges partial sketches per task, so a huge
    type never gathers its rows in one place; with ``accuracy`` 10000 the rank error is at
    most 0.01% of the group's size.  ``method="exact"``: the amounts of each type are
    counted per distinct value, and running counts over the sorted distinct values pick
    the value at rank floor(q × lines); only distinct amounts meet in the window step.
    """
    paid = enriched.where(F.col("total_amount").isNotNull())
    if method == "exact":
        return _exact_quantiles(paid, "product_type", "total_amount", {"median_amount": 0.5, "p90_amount": 0.9})
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        paid.groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "product_type",
            "lines",
            F.col("q")[0].cast("int").alias("median_amount"),
            F.col("q")[1].cast("int").alias("p90_amount"),
        )
    )


def _exact_quantiles(rows: DataFrame, group: str, value: str, wanted: dict[str, float]) -> DataFrame:
    """Per group: row count and, for each name → q, the value at 0-based rank floor(q × n)."""
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    ranked = counts.withColumn("__cum", F.sum("__n").over(upto)).withColumn("__total", F.sum("__n").over(whole))
    picks = []
    for name, q in wanted.items():
        rank = F.least(F.floor(F.col("__total") * F.lit(q)), F.col("__total") - 1)
        picks.append(F.min(F.when(F.col("__cum") > rank, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(F.max("__total").alias("lines"), *picks)


def run_item_amount_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return item_amount_quantiles(run_sales_with_products(spark, base))


def distinct_items_per_day(sales: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Lines per day and the number of distinct items sold that day.

    ``method="exact"`` counts in two aggregation steps: distinct (day, item) pairs, each
    task collapsing repeats before the shuffle, then pairs per day.  No group is gathered
    in one place, and the answer is exact, so it meets any error bound even for days
    with a handful of items, where a sketch's single register collision already costs
    several percent.  ``method="sketch"`` uses HyperLogLog++ with relative standard
    deviation ``rsd`` and fixed memory per day.
    """
    if method == "sketch":
        return sales.groupBy("date_of_sale").agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("item_id", rsd).cast("double").alias("distinct_items"),
        )
    pairs = sales.groupBy("date_of_sale", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("date_of_sale").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("item_id").cast("double").alias("distinct_items"),
    )


def run_distinct_items_per_day_approx(spark: SparkSession, base: str) -> DataFrame:
    return distinct_items_per_day(sales_table(spark, base))


DISTINCT_ITEMS_PER_DAY_APPROX_SQL = """
SELECT date_of_sale, COUNT(*) AS lines, CAST(COUNT(DISTINCT item_id) AS DOUBLE) AS distinct_items
FROM sale_records GROUP BY date_of_sale
"""
