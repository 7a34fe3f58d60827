import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabflow.operators.joins import (
    rows_per_match,
    rows_with_match,
    rows_without_match,
    rows_without_match_outer_form,
)
from tabflow.operators.numbering import global_row_number
from tabflow.operators.ranking import rank_within
from tabflow.plans import sales

SALE = "item_id bigint, item_qty int, unit_price int, total_amount int, date_of_sale date, source_file string"
CATALOGUE = "item_id bigint, product_name string, product_type string"
D1 = dt.date(2021, 5, 1)
D2 = dt.date(2021, 5, 2)


def sale(spark, rows):
    return spark.createDataFrame(rows, SALE)


def test_match_forms_differ_and_agree(spark):
    catalogue = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], CATALOGUE)
    s = sale(spark, [(1, 1, 1, 1, D1, "sales_1.csv"), (1, 2, 1, 2, D1, "sales_1.csv")])
    assert sorted(r.item_id for r in rows_per_match(catalogue, s, "item_id").collect()) == [1, 1]
    assert [r.item_id for r in rows_with_match(catalogue, s, "item_id").collect()] == [1]
    assert [r.item_id for r in rows_without_match(catalogue, s, "item_id").collect()] == [2]
    assert [r.item_id for r in rows_without_match_outer_form(catalogue, s, "item_id").collect()] == [2]


def test_sold_and_unsold_partition_the_catalogue(spark, sf001):
    catalogue = sales.catalogue_table(spark, sf001)
    sold = sales.run_products_sold(spark, sf001)
    unsold = sales.run_products_unsold(spark, sf001)
    assert sold.count() + unsold.count() == catalogue.count()
    assert sold.unionAll(unsold).exceptAll(catalogue).count() == 0
    per_sale = sales.run_products_sold_per_sale(spark, sf001)
    assert per_sale.distinct().exceptAll(sold.distinct()).count() == 0


def test_orphans_plus_matched_are_all_sales(spark, sf001):
    s = sales.sales_table(spark, sf001)
    orphans = sales.run_sales_orphan_items(spark, sf001)
    matched = rows_with_match(s, sales.catalogue_table(spark, sf001), "item_id")
    assert orphans.count() + matched.count() == s.count()


def test_rank_ties_gaps_and_nulls(spark):
    s = sale(
        spark,
        [
            (1, 1, 1, 5, D1, "sales_1.csv"),
            (2, 1, 1, 5, D1, "sales_1.csv"),
            (3, 1, 1, 9, D1, "sales_1.csv"),
            (4, 1, 1, None, D1, "sales_1.csv"),
            (5, 1, 1, 7, None, "sales_1.csv"),
            (6, 1, 1, 3, None, "sales_1.csv"),
            (7, 1, 1, 9, D2, "sales_1.csv"),
        ],
    )
    got = {r.item_id: r.date_wise_rank for r in sales.daily_sales_rank(s).collect()}
    assert got == {4: 1, 1: 2, 2: 2, 3: 4, 6: 1, 5: 2, 7: 1}
    blocked = rank_within(s.select(*sales.SALE_COLUMNS), ["date_of_sale"], "total_amount", "r",
                          block_rows=2)
    assert {r.item_id: r.r for r in blocked.collect()} == got


def _row_number(row):
    return row.row_number


def test_row_numbers_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, i % 3, 1, i, D1, "sales_1.csv") for i in range(200)] + [(3, 1, 1, 5, D1, "sales_1.csv")] * 5
    s = sale(spark, rows)
    one = sales.sales_row_numbers(s.coalesce(1)).collect()
    many = sales.sales_row_numbers(s.repartition(7), num_partitions=5).collect()
    counted = global_row_number(s.select(*sales.SALE_COLUMNS), ["item_id"], "row_number", rows_per_partition=40).collect()
    assert sorted(counted, key=_row_number) == sorted(one, key=_row_number)
    assert sorted(one, key=_row_number) == sorted(many, key=_row_number)
    numbers = sorted(r.row_number for r in many)
    assert numbers == list(range(1, len(rows) + 1))
    by_number = sorted(many, key=_row_number)
    assert all(a.item_id <= b.item_id for a, b in zip(by_number, by_number[1:]))


def test_global_row_number_spreads_a_hot_key(spark):
    df = spark.range(5000).select(F.lit(1).alias("k"), (F.col("id") % 3).alias("v"))
    out = global_row_number(df, ["k"], "n", num_partitions=6)
    assert sorted(r.n for r in out.collect()) == list(range(1, 5001))
    assert out.select(F.spark_partition_id().alias("p")).distinct().count() > 1


def test_discount_summary_fraction_and_zero_divisor(spark):
    s = sale(spark, [(1, 2, 50, 80, D1, "sales_1.csv")])
    r = sales.discount_summary(s).collect()[0]
    assert (r.total_amount_sum, r.discount_sum, r.pct_total) == (80, 20, 0.25)
    z = sale(spark, [(1, 2, 50, 0, D1, "sales_1.csv")])
    assert sales.discount_summary(z).collect()[0].pct_total is None


def test_line_amounts_do_not_wrap(spark):
    s = sale(spark, [(1, 50000, 90000, 10, D1, "sales_2.csv"), (2, None, 3, 1, D1, "sales_2.csv")])
    got = {r.item_id: (r.actual_total, r.discount) for r in sales.with_line_amounts(s).collect()}
    assert got == {1: (4_500_000_000, 4_499_999_990), 2: (None, None)}


def test_typed_filter_checks_the_record(spark):
    s = sale(spark, [(1, 1, 11, 1, D1, "sales_1.csv"), (2, 1, None, 1, D1, "sales_1.csv"), (3, 1, 10, 1, D1, "x")])
    valid, invalid = sales.typed_sales_filter(s)
    assert [r.item_id for r in valid.collect()] == [1]
    assert [r.item_id for r in invalid.collect()] == [2]
    assert valid.columns == sales.SALE_COLUMNS
    with pytest.raises(ValueError):
        sales.typed_sales_filter(s.drop("unit_price"))
    with pytest.raises(TypeError):
        sales.typed_sales_filter(s.withColumn("item_qty", F.col("item_qty").cast("string")))


def test_exclusion_keeps_nulls_and_other_spellings(spark):
    catalogue = spark.createDataFrame(
        [(1, "a", "Kitchen"), (2, "b", "KITCHEN"), (3, "c", " kitchen "), (4, "d", None), (5, "e", "Toys")], CATALOGUE
    )
    got = sorted(r.item_id for r in sales.products_excluding_types(catalogue).collect())
    assert got == [2, 3, 4]
    assert sales.products_excluding_types(catalogue).columns == catalogue.columns
    assert sorted(r.item_id for r in sales.products_excluding_types(catalogue, ["unknown"]).collect()) == [1, 2, 3, 5]


def test_cube_grouping_ids_and_grand_total(spark):
    enriched = spark.createDataFrame(
        [(1, None, "t", 2, 3, 4, D1)],
        "item_id bigint, product_name string, product_type string, item_qty int, unit_price int, total_amount int, date_of_sale date",
    )
    rows = sales.sales_cube(enriched).collect()
    assert sorted(r.grouping_id for r in rows) == [0, 1, 2, 3]
    total = [r for r in rows if r.grouping_id == 3][0]
    assert (total.item_id_sum, total.item_qty_sum, total.total_amount_sum) == (1, 2, 4)


def test_cube_grand_total_equals_global_sums(spark, sf001):
    cube = sales.run_sales_cube(spark, sf001)
    total = cube.where("grouping_id = 3").collect()[0]
    enriched = sales.run_sales_with_products(spark, sf001)
    g = enriched.agg(F.sum("total_amount").alias("t"), F.sum("item_qty").alias("q")).collect()[0]
    assert (total.total_amount_sum, total.item_qty_sum) == (g.t, g.q)


def test_top_items_put_null_revenue_last_and_break_ties_by_id(spark):
    s = sale(
        spark,
        [(5, 1, 1, 10, D1, "a"), (3, 1, 1, 10, D1, "a"), (9, 1, 1, None, D1, "a"), (1, 1, 1, 2, D1, "a")],
    )
    got = [(r.position, r.item_id, r.revenue) for r in sales.top_items_by_revenue(s, k=3).orderBy("position").collect()]
    assert got == [(1, 3, 10), (2, 5, 10), (3, 1, 2)]


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = sales.run_item_amount_quantiles_approx(spark, sf001).collect()
    enriched = sales.run_sales_with_products(spark, sf001).where("total_amount IS NOT NULL")
    groups = {}
    for r in enriched.select("product_type", "total_amount").collect():
        groups.setdefault(r.product_type, []).append(r.total_amount)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.product_type])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_distinct_items_within_five_percent(spark, sf001):
    got = {r.date_of_sale: r for r in sales.run_distinct_items_per_day_approx(spark, sf001).collect()}
    exact = (
        sales.sales_table(spark, sf001)
        .groupBy("date_of_sale")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("item_id").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.date_of_sale].lines == r.lines
        assert abs(got[r.date_of_sale].distinct_items - r.d) <= 0.05 * r.d


def test_materialized_copy_round_trips(spark, tmp_path):
    enriched = spark.createDataFrame(
        [(1, "a", "t", 1, 1, 5, D1), (1, "a", "t", 1, 1, None, D1), (2, "b", "t", 1, 1, None, D1)],
        "item_id bigint, product_name string, product_type string, item_qty int, unit_price int, total_amount int, date_of_sale date",
    )
    out = sales.materialized_item_revenue(enriched, str(tmp_path / "copy"))
    assert {r.item_id: r.revenue for r in out.collect()} == {1: 5, 2: None}
    again = sales.materialized_item_revenue(enriched.where("item_id = 1"), str(tmp_path / "copy"))
    assert [r.item_id for r in again.collect()] == [1]


def test_stacked_exports_keep_every_row(spark, sf001):
    s = sales.sales_table(spark, sf001)
    stacked = sales.run_sales_exports_union(spark, sf001)
    assert stacked.count() == s.count()
    assert stacked.columns == sales.SALE_COLUMNS


def test_sql_form_of_coverage_matches_dataframe_form(spark, sf001):
    catalogue = sales.catalogue_table(spark, sf001)
    first = sales.export_rows(sales.sales_table(spark, sf001))
    per_sale, sold, unsold_outer, unsold = sales.product_coverage_sql(spark, catalogue, first)
    expected = [sales.run_products_sold_per_sale(spark, sf001), sales.run_products_sold(spark, sf001),
                sales.run_products_unsold_outer_form(spark, sf001), sales.run_products_unsold(spark, sf001)]
    for got, want in zip([per_sale, sold, unsold_outer, unsold], expected):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cube_of_nothing_still_has_a_grand_total(spark):
    empty = spark.createDataFrame([], SALE)
    catalogue = spark.createDataFrame([], CATALOGUE)
    rows = sales.sales_cube_from_tables(empty, catalogue).collect()
    assert [(r.grouping_id, r.total_amount_sum) for r in rows] == [(3, None)]


def test_exact_quantiles_pick_the_exact_ranks(spark, sf001):
    enriched = sales.run_sales_with_products(spark, sf001)
    got = {r.product_type: r for r in sales.item_amount_quantiles(enriched, method="exact").collect()}
    groups = {}
    for r in enriched.where("total_amount IS NOT NULL").select("product_type", "total_amount").collect():
        groups.setdefault(r.product_type, []).append(r.total_amount)
    assert set(got) == set(groups)
    for kind, values in groups.items():
        values.sort()
        n = len(values)
        assert got[kind].lines == n
        assert got[kind].median_amount == values[int(0.5 * n)]
        assert got[kind].p90_amount == values[min(int(0.9 * n), n - 1)]


def test_exporting_a_file_twice_changes_no_revenue(spark, sf001):
    sales_rows, catalogue = sales.sales_table(spark, sf001), sales.catalogue_table(spark, sf001)
    again = sales_rows.where(F.col("source_file") == "sales_1.csv").withColumn("source_file", F.lit("copy.csv"))
    plain, twice = (
        sorted(map(tuple, sales.reconciled_revenue_by_type(s, c).collect()), key=str)
        for s, c in ((sales_rows, catalogue), (sales_rows.union(again), catalogue.union(catalogue)))
    )
    assert plain == twice


def test_the_cube_joins_the_catalogue_once(spark, sf001):
    text = sales.run_sales_cube(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in text
