"""Inputs where one key holds a third of all rows: work must spread over tasks and
results must stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from tabflow.operators.numbering import global_row_number, parts_for
from tabflow.operators.ranking import rank_within
from tabflow.plans import sales

N = 30000


def skewed_sales(spark):
    """Sales made up for the tests: item 7 and 2021-01-01 each hold a third of the rows."""
    hot_day = F.lit(dt.date(2021, 1, 1))
    other_day = F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 365).cast("int"))
    return spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).cast("bigint").alias("item_id"),
        (F.col("id") % 11).cast("int").alias("item_qty"),
        (F.col("id") % 13).cast("int").alias("unit_price"),
        (F.col("id") % 97).cast("int").alias("total_amount"),
        F.when(F.col("id") % 3 == 1, hot_day).otherwise(other_day).alias("date_of_sale"),
        F.lit("sales_1.csv").alias("source_file"),
    )


def test_numbering_splits_the_hot_item(spark):
    s = skewed_sales(spark).select(*sales.SALE_COLUMNS)
    numbered = global_row_number(s, ["item_id"], "n", num_partitions=12)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < N / 3 / 2
    assert sorted(r.n for r in numbered.select("n").collect()) == list(range(1, N + 1))


def test_rank_over_a_hot_day_is_exact(spark):
    s = skewed_sales(spark)
    got = rank_within(s, ["date_of_sale"], "total_amount", "r").where(F.col("date_of_sale") == dt.date(2021, 1, 1))
    amounts = sorted(r.total_amount for r in s.where(F.col("date_of_sale") == dt.date(2021, 1, 1)).collect())
    first_at = {}
    for i, a in enumerate(amounts):
        first_at.setdefault(a, i + 1)
    assert got.count() == len(amounts)
    assert all(r.r == first_at[r.total_amount] for r in got.collect())


def test_catalogue_joins_keep_every_hot_row(spark):
    s = skewed_sales(spark)
    catalogue = spark.range(1000).select(
        F.col("id").alias("item_id"), F.concat(F.lit("p"), F.col("id")).alias("product_name"),
        F.lit("t").alias("product_type"))
    assert sales.sales_with_products(s, catalogue).count() == N
    revenue = sales.revenue_by_product_type(s, catalogue, min_price=-1).collect()[0].revenue
    assert revenue == s.agg(F.sum("total_amount")).collect()[0][0]
    cube_total = sales.sales_cube_from_tables(s, catalogue).where("grouping_id = 3").collect()[0]
    assert cube_total.total_amount_sum == revenue


def test_ranks_do_not_depend_on_block_size(spark):
    s = skewed_sales(spark).withColumn("total_amount", (F.col("item_qty") * 1000 + F.col("total_amount")).cast("int"))
    plain = rank_within(s, ["date_of_sale"], "total_amount", "r")
    blocked = rank_within(s, ["date_of_sale"], "total_amount", "r", block_rows=97)
    a = sorted(tuple(r) for r in plain.select("date_of_sale", "total_amount", "item_id", "r").collect())
    b = sorted(tuple(r) for r in blocked.select("date_of_sale", "total_amount", "item_id", "r").collect())
    assert a == b and len(a) == N


def test_shares_of_the_cube_do_not_grow_with_the_sales(spark, monkeypatch):
    s = skewed_sales(spark)
    catalogue = spark.range(1000).select(
        F.col("id").alias("item_id"), F.concat(F.lit("p"), F.col("id")).alias("product_name"), F.lit("t").alias("product_type"))
    monkeypatch.setattr(sales, "parts_for", lambda df: parts_for(df, 1000))
    cube = sales.sales_cube_from_tables(s, catalogue)
    sizes = [r["count"] for r in cube.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) > 15 and max(sizes) < cube.count() / 8
    names = [r.product_name or "" for r in cube.select("product_name").collect()]
    assert names == sorted(names)


def test_a_busy_item_is_dealt_by_day_and_joined_once(spark):
    s = skewed_sales(spark)
    catalogue = spark.createDataFrame([(i, f"p{i}") for i in [*range(1000), 7]], "item_id long, product_name string")
    lines, named = sales._dealt_by_item(s, catalogue, 24)
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == N and max(sizes) < N / 6
    assert lines.join(named, ["item_id", "slice"]).count() == s.join(catalogue, "item_id").count()


def test_the_cube_deals_sale_lines_once_for_sums_and_join(spark, monkeypatch):
    s = skewed_sales(spark)
    odd = s.limit(50).withColumns({"date_of_sale": F.lit(None).cast("date"), "item_qty": F.lit(None).cast("int")})
    s = s.union(odd).union(odd.withColumn("item_id", F.lit(None).cast("bigint")))
    names = [(i, None if i % 50 == 0 else f"p{i % 90}") for i in [*range(900), 7, 8]]
    catalogue = spark.createDataFrame(names, "item_id long, product_name string").withColumn("product_type", F.lit("t"))
    plans, kept = [], sales.checkpointed
    monkeypatch.setattr(sales, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or kept(df))
    cube = sales.sales_cube_from_tables(s, catalogue).collect()
    assert plans[0].count("RepartitionByExpression") == 3  # sale lines, catalogue, names and days
    assert sorted(map(str, cube)) == sorted(map(str, sales.sales_cube(sales.sales_with_products(s, catalogue)).collect()))


def test_equal_sale_lines_meet_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(sales, "parts_for", lambda df: parts_for(df, 1000))
    lines = sales.reconciled_sales(skewed_sales(spark))
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == N // 1000 and max(sizes) < N / 10
    assert lines.agg(F.sum("times")).first()[0] == N
