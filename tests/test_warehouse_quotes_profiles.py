import datetime as dt
import glob

from pyspark.sql import functions as F

from tabflow.plans import profiles, quotes, retail, warehouse
from tabflow.session import run_dir, shared_dir

TESTING = "date date, state string, total_samples double, negative double, positive double"


def test_star_schema_null_state(spark):
    d = dt.date(2020, 3, 1)
    t = spark.createDataFrame([(d, "A", 1.0, None, 1.0), (d, "A", 2.0, 1.0, 1.0), (d, None, 3.0, 1.0, 2.0)], TESTING)
    dates, states, facts = warehouse.star_schema(t)
    assert states.count() == 2 and dates.count() == 1
    assert facts.count() == 2
    assert facts.columns == ["StateId", "DateId", "TotalSamples", "Positive", "Negative"]


def test_star_schema_joins_back_to_its_source(spark, sf001):
    t = warehouse.testing_table(spark, sf001)
    dates, states, facts = warehouse.star_schema(t)
    back = facts.join(states, "StateId").join(dates, "DateId").select(
        F.col("Date").alias("date"), F.col("State").alias("state"),
        F.col("TotalSamples").alias("total_samples"), F.col("Negative").alias("negative"),
        F.col("Positive").alias("positive"))
    source = t.where("state IS NOT NULL")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert states.select("StateId").distinct().count() == states.count()


def test_star_ids_do_not_depend_on_partitioning(spark, sf001):
    t = warehouse.testing_table(spark, sf001)
    a = warehouse.dim_state(t.coalesce(1)).collect()
    b = warehouse.dim_state(t.repartition(9)).collect()
    assert sorted(a, key=lambda r: r.StateId) == sorted(b, key=lambda r: r.StateId)


def test_star_schema_writes_headed_csv(spark, sf001, tmp_path):
    warehouse.write_star_schema(warehouse.testing_table(spark, sf001), str(tmp_path))
    facts = spark.read.option("header", True).csv(str(tmp_path / "factData"))
    assert facts.columns == ["StateId", "DateId", "TotalSamples", "Positive", "Negative"]


def test_moving_average_restarts_each_year(spark):
    rows = [("KVX", dt.date(2020, 12, d), float(d)) for d in range(1, 22)] + [("KVX", dt.date(2021, 1, 1), 100.0)]
    equity = spark.createDataFrame(
        [(s, d, 0.0, 0.0, 0.0, v, 0.0, 1) for s, d, v in rows],
        "symbol string, date date, open double, high double, low double, close double, adj_close double, volume bigint")
    got = {r.date: r.avg_20 for r in quotes.symbol_moving_averages(equity).collect()}
    assert got[dt.date(2020, 12, 1)] == 1.0
    assert got[dt.date(2020, 12, 20)] == 10.5
    assert got[dt.date(2020, 12, 21)] == 11.5
    assert got[dt.date(2021, 1, 1)] == 100.0


def test_moving_average_ignores_nulls(spark):
    equity = spark.createDataFrame(
        [("X", dt.date(2020, 1, 1), None), ("X", dt.date(2020, 1, 2), 4.0), ("X", dt.date(2020, 1, 3), None)],
        "symbol string, date date, close double").select(
        "symbol", "date", *[F.lit(0.0).alias(c) for c in ("open", "high", "low")], "close",
        F.lit(0.0).alias("adj_close"), F.lit(1).cast("bigint").alias("volume"))
    got = [r.avg_20 for r in quotes.symbol_moving_averages(equity).orderBy("date").collect()]
    assert got == [None, 4.0, 4.0]


def test_coin_cleaning(spark):
    coins = spark.createDataFrame(
        [("NOVA", "12/31/2023", "82,909.25", "-", "", "1,0.5"), ("NOVA", "1/2/2023", "1", "2", "3", "4")],
        "symbol string, date string, price string, open string, high string, low string")
    got = [tuple(r) for r in quotes.coin_quotes_cleaned(coins).collect()]
    assert got == [("NOVA", dt.date(2023, 12, 31), 82909.25, None, None, 10.5), ("NOVA", None, 1.0, 2.0, 3.0, 4.0)]


def test_asset_report_writes_csv(spark, sf001, tmp_path):
    report = quotes.run_asset_moving_averages(spark, sf001)
    quotes.write_asset_report(report, str(tmp_path / "r"))
    assert spark.read.option("header", True).csv(str(tmp_path / "r")).columns == report.columns
    assert report.columns[:2] == ["Year", "date"]


def test_explode_shapes(spark):
    rows = [("p1", ["a", "b"], {"k": "v"}), ("p2", ["c", "a", None], None), ("p3", ["d", ""], {}),
            ("p4", None, None), ("p5", [], None)]
    p = profiles.profiles_from_rows(spark, rows)
    assert profiles.languages_exploded(p).count() == 7
    assert profiles.languages_exploded_outer(p).count() == 9


def test_profiles_from_catalogue(spark):
    catalogue = spark.createDataFrame(
        [(5, "a b", "t"), (6, "a b", "t"), (7, "a b", None), (8, "a b", "t"), (9, None, "t")],
        "item_id bigint, product_name string, product_type string")
    got = {r.name if r.name else "none": r for r in profiles.nested_profiles(catalogue).collect()}
    rows = profiles.nested_profiles(catalogue).collect()
    assert [r.known_languages for r in rows] == [None, [], ["a", "b", None], ["a", "b"], None]
    assert rows[2].properties == {"type": None, "brand": "a"}
    assert rows[4].properties == {"type": "t", "brand": None}
    assert got


def test_star_join_broadcasts_both_dimensions_whatever_the_input_size(spark):
    # 200,000 rows are far above the broadcast limit set here; the dimensions stay far below it.
    testing = spark.range(200_000).selectExpr(
        "date_add(date'2020-01-01', int(id % 300)) AS date", "concat('s', id % 50) AS state",
        "double(id) AS total_samples", "double(id) AS negative", "double(id) AS positive")
    child = spark.newSession()
    child.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    path = run_dir(spark, "testing")
    testing.write.parquet(path)
    facts = warehouse.star_schema(child.read.parquet(path))[2]
    assert facts.count() == 200_000
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_registered_runs_leave_their_outputs(spark, sf001):
    quotes.run_asset_moving_averages(spark, sf001)
    facts = warehouse.run_star_fact_testing(spark, sf001)
    retail.run_monthly_category_profit(spark, sf001)
    retail.run_retail_orders_cleaned(spark, sf001)
    out = shared_dir(spark)
    assert facts.dtypes[:2] == [("StateId", "bigint"), ("DateId", "bigint")]
    for pattern in ("asset_moving_averages-*/*.csv", "star-*/dimState/*.csv", "star-*/factData/*.csv",
                    "monthly_category_profit-*/year=*/month=*/*.csv", "retail_orders_cleaned-*/parse_status=rejected/*.parquet"):
        assert glob.glob(f"{out}/{pattern}"), pattern


def test_signals_skip_days_equal_to_the_average(spark):
    # Made-up closes: equal to the average on the first two days, above it, below it, above again, and a new year.
    closes = [5.0, 5.0, 8.0, 1.0, 1.0, 9.0]
    days = [dt.date(2022, 12, 20 + k) for k in range(6)] + [dt.date(2023, 1, 2), dt.date(2023, 1, 3)]
    rows = [("equity", "A", d, v) for d, v in zip(days, [*closes, 1.0, 9.0])]
    out = quotes.moving_average_signals(spark.createDataFrame(rows, "market string, symbol string, date date, value double"))
    assert [(r.date.day, r.signal) for r in out.orderBy("date").collect()] == [(23, "down"), (25, "up")]


def test_stored_reports_keep_odd_texts_apart(spark, tmp_path):
    # Made-up categories and states with blanks, quotes, backslashes and line breaks.
    odd = [None, "", " a", "a", 'say "b"', "c\\", "d\ne", "f,g"]
    monthly = spark.createDataFrame([(2020 + y, 1, c, "s", 2, 1.25 + y) for c in odd for y in (0, 1, 3)] + [(None, None, "a", "s", 1, 1.0)],
                                    "year int, month int, category string, sub_category string, total_quantity_sold bigint, total_profit double")
    retail.write_monthly_category_profit(monthly, str(tmp_path / "monthly"))
    out = retail.yearly_category_profit(retail.read_monthly_category_profit(spark, str(tmp_path / "monthly"))).collect()
    assert {r.category for r in out} == set(odd) and len(out) == 3 * len(odd)
    assert {(r.year, r.profit_change and float(r.profit_change)) for r in out} == {(2020, None), (2021, 1.0), (2023, None)}

    testing = spark.createDataFrame([(dt.date(2021, 3, d), s, 10.0 * d, 1.0, float(d)) for s in odd for d in (1, 2)],
                                    "date date, state string, total_samples double, negative double, positive double")
    warehouse.write_star_schema(testing, str(tmp_path / "star"))
    report = warehouse.state_testing_report(*warehouse.read_star_schema(spark, str(tmp_path / "star"))).collect()
    assert {r.state for r in report} == set(odd) - {None}
    assert {(r.total_samples, r.positive, r.positive_share) for r in report} == {(20.0, 2.0, 0.1)}
