import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from tabflow.functions import cleaning as C
from tabflow.plans import retail

ORDERS = (
    "row_id bigint, order_id string, order_date string, market string, segment string, category string, "
    "sub_category string, sales string, quantity int, discount double, profit string, returns string"
)


# The texts below are made up for the tests, with deliberately malformed values.


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_money_amounts(spark):
    got = one_col(spark, ["$12.50", "-$3.25", "$1,234.50", "n/a", "USD 5.10", "$ 12.00", None, "--"], C.money_amount)
    D = decimal.Decimal
    assert got == [D("12.50"), D("-3.25"), D("1234.50"), None, None, D("12.00"), None, None]


def test_unpadded_dates(spark):
    got = one_col(spark, ["1/5/2014", "01/05/2014", "2/30/2014", "2019-04-05", "7/4/2020 14:30", "", None, "1/5/14"],
                  C.parse_date_unpadded)
    d = dt.date(2014, 1, 5)
    assert got == [d, d, None, None, None, None, None, None]


def test_padded_dates(spark):
    got = one_col(spark, ["01/05/2014", "1/5/2014", "02/30/2014"], C.parse_date_padded)
    assert got == [dt.date(2014, 1, 5), None, None]


def test_whole_and_decimal_values(spark):
    texts = ["30", "30.9", " 41.5 ", "-0.5", "1e2", "NaN", "", None, "ERR", "-3.3"]
    assert one_col(spark, texts, C.whole_value) == [30, 30, 41, 0, None, None, None, None, None, -3]
    D = decimal.Decimal
    assert one_col(spark, texts, C.decimal_value) == [
        D("30.000"), D("30.900"), D("41.500"), D("-0.500"), None, None, None, None, None, D("-3.300")]


def test_number_values(spark):
    got = one_col(spark, ["264.20", "12,345.60", "n/a", "", "NaN", "-", " 12.5 ", "1e3", None], C.number_value)
    assert got == [264.2, 12345.6, None, None, None, None, 12.5, 1000.0, None]


def test_split_keeps_empty_tokens(spark):
    assert one_col(spark, ["a  b", "", "  "], C.split_words) == [["a", "", "b"], [""], ["", "", ""]]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(C.safe_ratio("a", "b")).collect()] == [0.25, None, None]


def _orders(spark, rows):
    full = [(i, f"o{i}", d, "m", "s", c, sc, "$1", q, 0.0, p, r) for i, (d, c, sc, q, p, r) in enumerate(rows)]
    return spark.createDataFrame(full, ORDERS)


def test_only_exact_no_counts_and_nulls_sort_first(spark):
    rows = [
        ("1/5/2014", "A", "x", 1, "$1.00", "No"),
        ("1/6/2014", "A", "x", 2, "$1,000.005", "No"),
        ("1/7/2014", "A", "x", 4, "$5.00", "Yes"),
        ("1/7/2014", "A", "x", 8, "$5.00", "no"),
        ("1/7/2014", "A", "x", 16, "$5.00", None),
        ("bad", "A", "x", 32, "n/a", "No"),
        ("2/2/2014", None, "x", None, "$2.00", "No"),
    ]
    got = [tuple(r) for r in retail.monthly_category_profit(_orders(spark, rows)).collect()]
    assert got == [
        (None, None, "A", "x", 32, None),
        (2014, 1, "A", "x", 3, 1001.01),
        (2014, 2, None, "x", None, 2.0),
    ]


def test_cleaned_and_rejects_split_the_input(spark):
    rows = [("1/5/2014", "A", "x", 1, "$1.00", "No"), ("2/30/2014", "A", "x", 1, "$1.00", "No"),
            ("1/5/2014", "A", "x", 1, "USD 5", "No")]
    clean, rejects = retail.retail_orders_cleaned(_orders(spark, rows))
    assert [r.row_id for r in clean.collect()] == [0]
    assert sorted(r.row_id for r in rejects.collect()) == [1, 2]
    assert rejects.columns == _orders(spark, rows).columns


def test_report_written_as_partitioned_headerless_csv(spark, sf001, tmp_path):
    report = retail.run_monthly_category_profit(spark, sf001)
    out = str(tmp_path / "report")
    retail.write_monthly_category_profit(report, out)
    retail.write_monthly_category_profit(report.where("year = 2019"), out)
    years = sorted(d for d in os.listdir(out) if d.startswith("year="))
    assert years == ["year=2019"]
    back = spark.read.schema("category string, sub_category string, q bigint, p double").csv(out)
    assert back.count() == report.where("year = 2019").count()


def test_write_cleaned_orders(spark, sf001, tmp_path):
    orders = retail.orders_table(spark, sf001)
    path = str(tmp_path / "orders")
    retail.write_cleaned_orders(orders, path)
    assert sorted(os.listdir(path))[-2:] == ["parse_status=parsed", "parse_status=rejected"]
    clean = retail.read_cleaned_orders(spark, path)
    rejects = retail.read_rejected_orders(spark, path, orders.columns)
    assert clean.count() + rejects.count() == orders.count()
    want_clean, want_rejects = retail.retail_orders_cleaned(orders)
    assert clean.exceptAll(want_clean).count() == 0 and want_clean.exceptAll(clean).count() == 0
    assert rejects.exceptAll(want_rejects).count() == 0
    assert "PartitionFilters: [isnotnull(parse_status" in _plan(clean)


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_profit_characters_are_a_parameter(spark):
    rows = [("1/5/2014", "A", "x", 1, "$1,234.50", "No")]
    default = retail.monthly_category_profit(_orders(spark, rows)).collect()[0]
    dollar_only = retail.monthly_category_profit(_orders(spark, rows), strip="$").collect()[0]
    assert (default.total_profit, dollar_only.total_profit) == (1234.5, None)
