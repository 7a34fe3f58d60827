import os

from tabflow import cli


def test_parser_knows_every_job():
    parser = cli.build_parser()
    args = parser.parse_args(["monthly-category-profit", "--input", "in", "--output", "out"])
    assert args.fn is cli.monthly_category_profit
    args = parser.parse_args(["stream-temperature-alerts", "--readings", "r", "--limits", "l",
                              "--output", "o", "--checkpoint", "c", "--once"])
    assert args.once and args.fn is cli.stream_temperature_alerts


def test_jobs_run_from_the_command_line(spark, sf001, tmp_path):
    out = str(tmp_path / "profit")
    cli.main(["monthly-category-profit", "--input", sf001, "--output", out])
    assert any(d.startswith("year=") for d in os.listdir(out))
    cli.main(["asset-moving-averages", "--input", sf001, "--output", str(tmp_path / "assets")])
    assert spark.read.option("header", True).csv(str(tmp_path / "assets")).count() > 0
    cli.main(["materialized-item-revenue", "--input", sf001, "--output", str(tmp_path / "m")])
    assert spark.read.parquet(str(tmp_path / "m" / "item_revenue")).count() > 0
    cli.main(["price-regression", "--input", sf001])
    cli.main(["product-coverage", "--input", sf001, "--output", str(tmp_path / "coverage")])
    assert sorted(os.listdir(tmp_path / "coverage")) == ["sold", "sold_per_sale", "unsold", "unsold_outer_form"]


def test_alerts_from_the_command_line(spark, tmp_path):
    readings, limits = tmp_path / "readings", tmp_path / "limits.csv"
    readings.mkdir()
    (readings / "1.csv").write_text("device_id,temperature,timestamp\nd1,31.5,2024-03-01T00:00:00.000000Z\n")
    limits.write_text("device_id,max_temp\nd1,30\n")
    cli.main(["stream-temperature-alerts", "--readings", str(readings), "--limits", str(limits),
              "--output", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "cp"), "--once"])
    assert [r.temperature for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [31]


def test_stream_jobs_from_the_command_line(spark, tmp_path):
    text = tmp_path / "text"
    text.mkdir()
    (text / "1.txt").write_text("ta le x\nx\n")
    cli.main(["stream", "word-type-count", "--text", str(text), "--output", str(tmp_path / "types"),
              "--checkpoint", str(tmp_path / "cp1"), "--once"])
    got = {r.type: r["count"] for r in spark.read.parquet(str(tmp_path / "types")).collect()}
    assert got == {"group_a": 1, "group_b": 1, None: 2}
    cli.main(["stream", "word-count", "--text", str(text), "--output", str(tmp_path / "changes"),
              "--checkpoint", str(tmp_path / "cp3"), "--once", "--changes"])
    from tabflow.streaming.runner import latest_rows
    assert {r.word: r["count"] for r in latest_rows(spark, str(tmp_path / "changes"), ["word"]).collect()} == {
        "ta": 1, "le": 1, "x": 2}
    prices = tmp_path / "prices"
    prices.mkdir()
    (prices / "1.csv").write_text(
        "ticker,price,price_time\nK,10,2024-03-01T10:02:00.000000Z\nK,20,2024-03-01T10:07:00.000000Z\n"
        "K,5,2024-03-01T12:00:00.000000Z\n")
    cli.main(["stream", "tumbling-price-average", "--prices", str(prices), "--output", str(tmp_path / "avg"),
              "--checkpoint", str(tmp_path / "cp2"), "--once"])
    assert sorted(r.avg_price for r in spark.read.parquet(str(tmp_path / "avg")).collect()) == [15.0]


def test_jobs_read_csv_exports(spark, tmp_path):
    # Made-up export files in the layout the sales jobs were first written for.
    (tmp_path / "sales_1.csv").write_text(
        "item_id,item_qty,unit_price,total_amount,date_of_sale\n1,2,50,80,2021-05-01\n1,1,50,50,2021-05-02\n")
    (tmp_path / "sales_2.csv").write_text("item_id,item_qty,unit_price,total_amount,date_of_sale\n2,1,5,5,2021-06-01\n")
    exports = f"{tmp_path / 'sales_1.csv'},{tmp_path / 'sales_2.csv'}"
    out = str(tmp_path / "summary")
    cli.main(["discount-summary", "--sales-exports", exports, "--output", out])
    r = spark.read.parquet(out).collect()[0]
    assert (r.total_amount_sum, r.discount_sum, r.pct_total) == (130, 20, 20 / 130)
    cli.main(["sales-exports-union", "--sales-exports", exports, "--output", str(tmp_path / "stacked")])
    assert spark.read.parquet(str(tmp_path / "stacked")).count() == 3
    (tmp_path / "state_testing.csv").write_text(
        "date,state,total_samples,negative,positive\n2020-03-01,A,3,2,1\n2020-03-01,,4,3,1\n")
    cli.main(["star-schema", "--input", str(tmp_path), "--format", "csv", "--output", str(tmp_path / "star")])
    assert spark.read.option("header", True).csv(str(tmp_path / "star" / "factData")).count() == 1


def test_ingest_from_the_command_line(spark, tmp_path, capsys):
    feed = tmp_path / "news"
    feed.mkdir()
    # A made-up news file.
    (feed / "1.json").write_text('{"ticker": "K", "news": "n1", "date_of_news": "2024-03-01T10:00:00.000000Z"}\n'
                                 '{"ticker": null, "news": null, "date_of_news": null}\n')
    args = ["ingest", "news", "--source", str(feed), "--output", str(tmp_path / "table"),
            "--checkpoint", str(tmp_path / "cp")]
    cli.main(args)
    cli.main(args)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2
