"""Command-line entry points: ``python -m tabflow <job> --input <tables> --output <folder>``.

``--input`` is a folder holding the input tables as ``<name>.parquet`` (or, with
``--format csv``, as headed ``<name>.csv`` read under the declared schemas); sales jobs
can take the raw export files with ``--sales-exports``.  ``stream`` runs any stream job
over feed folders.  The session is taken from the environment (``spark-submit`` supplies
the master); intermediate tables and checkpoints go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("tabflow").getOrCreate()


def _table(spark: SparkSession, args, name: str):
    """Input table ``name`` as the command line describes it."""
    from tabflow.sources.tables import load_table, sales_from_exports

    if name == "sale_records" and getattr(args, "sales_exports", None):
        return sales_from_exports(spark, args.sales_exports.split(","))
    return load_table(spark, args.input, name, args.format)


def _show(df, limit: int = 20) -> None:
    for row in df.limit(limit).collect():
        print(json.dumps(row.asDict(), default=str))


def monthly_category_profit(args) -> None:
    from tabflow.plans import retail

    spark = _session()
    report = retail.monthly_category_profit(_table(spark, args, "retail_orders"))
    retail.write_monthly_category_profit(report, args.output)


def retail_orders_cleaned(args) -> None:
    from tabflow.plans import retail

    spark = _session()
    retail.write_cleaned_orders(_table(spark, args, "retail_orders"), args.output)


def asset_moving_averages(args) -> None:
    from tabflow.plans import quotes

    spark = _session()
    report = quotes.asset_moving_averages(
        _table(spark, args, "equity_quotes"),
        quotes.coin_quotes_cleaned(_table(spark, args, "coin_quotes")),
        restart=not args.continuous,
        years=(args.first_year, args.last_year),
    )
    quotes.write_asset_report(report, args.output)


def discount_summary(args) -> None:
    from tabflow.plans import sales

    spark = _session()
    result = sales.discount_summary(sales.export_rows(_table(spark, args, "sale_records"), args.export))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    _show(result)


def materialized_item_revenue(args) -> None:
    from tabflow.plans import sales

    spark = _session()
    enriched = sales.sales_with_products(_table(spark, args, "sale_records"), _table(spark, args, "product_meta"))
    revenue = sales.materialized_item_revenue(enriched, f"{args.output}/enriched")
    revenue.write.mode("overwrite").parquet(f"{args.output}/item_revenue")


def sales_exports_union(args) -> None:
    from tabflow.plans import sales

    spark = _session()
    if args.sales_exports:
        from tabflow.sources.tables import sales_from_exports

        sales_from_exports(spark, args.sales_exports.split(",")).drop("source_file").write.mode(
            "overwrite"
        ).parquet(args.output)
    elif args.format == "parquet":
        from tabflow.session import table_path

        sales.write_stacked_exports(spark, table_path(args.input, "sale_records"), args.output)
    else:
        sales.stack_exports_of(_table(spark, args, "sale_records")).write.mode("overwrite").parquet(args.output)


def product_coverage(args) -> None:
    from tabflow.plans import sales

    spark = _session()
    catalogue = _table(spark, args, "product_meta")
    first = sales.export_rows(_table(spark, args, "sale_records"), args.export)
    forms = sales.product_coverage_sql(spark, catalogue, first)
    for name, df in zip(["sold_per_sale", "sold", "unsold_outer_form", "unsold"], forms):
        df.write.mode("overwrite").parquet(f"{args.output}/{name}")


def star_schema(args) -> None:
    from tabflow.plans import warehouse

    spark = _session()
    warehouse.write_star_schema(_table(spark, args, "state_testing"), args.output)


def price_regression(args) -> None:
    from tabflow.plans import housing

    spark = _session()
    fit, predictions, summary = housing.price_regression(
        _table(spark, args, "house_listings"), args.suburb, args.seed
    )
    print(json.dumps({"coefficients": fit}))
    _show(summary)
    if args.output:
        predictions.write.mode("overwrite").parquet(f"{args.output}/predictions")


def stream_temperature_alerts(args) -> None:
    from tabflow.sources.files import read_csv_text
    from tabflow.streaming import jobs, runner
    from tabflow.streaming.sources import READING_SCHEMA, csv_stream

    spark = _session()
    readings = csv_stream(spark, args.readings, READING_SCHEMA)
    limits = read_csv_text(spark, args.limits)
    query = jobs.temperature_alerts(readings, limits, exact=args.exact)
    q = runner.start(
        query, args.output, args.checkpoint, "append",
        available_now=args.once, processing_time=None if args.once else args.trigger,
    )
    q.awaitTermination()


def _stream_query(spark, args):
    """The stream job ``args.stream_job`` over its feed folders, and its output mode."""
    from tabflow.sources.files import read_csv_text
    from tabflow.streaming import jobs
    from tabflow.streaming.sources import NEWS_SCHEMA, PRICE_SCHEMA, READING_SCHEMA, csv_stream, json_stream, text_stream

    name = args.stream_job
    if name in ("word-count", "word-type-count", "word-type-lookup"):
        lines = text_stream(spark, args.text)
        lookup = read_csv_text(spark, args.lookup) if args.lookup else jobs.word_type_lookup_table(spark)
        if name == "word-count":
            return jobs.word_count(lines), "complete"
        if name == "word-type-count":
            return jobs.word_type_count(lines, lookup), "complete"
        return jobs.word_types(lines, lookup), "append"
    if name == "news-count-by-ticker":
        return jobs.news_count_by_ticker(json_stream(spark, args.news, NEWS_SCHEMA)), "complete"
    if name == "alert-counts-by-device":
        alerts = jobs.temperature_alerts(csv_stream(spark, args.readings, READING_SCHEMA), read_csv_text(spark, args.limits))
        return jobs.alert_counts_by_device(alerts), "complete"
    if name == "topic-decode":
        from tabflow.streaming.sources import topic_stream

        return jobs.decode_payload(topic_stream(spark, args.servers, args.topic)), "append"
    prices = csv_stream(spark, args.prices, PRICE_SCHEMA)
    if name == "price-news-join":
        return jobs.price_news_join(prices, json_stream(spark, args.news, NEWS_SCHEMA)), "append"
    if name == "news-price-interval-join":
        return jobs.news_price_interval_join(prices, json_stream(spark, args.news, NEWS_SCHEMA)), "append"
    if name == "sliding-price-average":
        return jobs.windowed_price_average(prices, by_ticker=args.by_ticker), "append"
    if name == "tumbling-price-average":
        return jobs.windowed_price_average(prices, slide=None, by_ticker=args.by_ticker), "append"
    raise ValueError(f"unknown stream job {name!r}")


STREAM_JOBS = [
    "word-count", "word-type-count", "word-type-lookup", "news-count-by-ticker", "alert-counts-by-device",
    "price-news-join", "news-price-interval-join", "sliding-price-average", "tumbling-price-average",
    "topic-decode",
]


def stream(args) -> None:
    from tabflow.streaming import runner

    spark = _session()
    query, mode = _stream_query(spark, args)
    if args.changes and mode == "complete":
        mode = "update"
    q = runner.start(
        query, args.output, args.checkpoint, mode,
        available_now=args.once, processing_time=None if args.once else args.trigger,
    )
    q.awaitTermination()


def ingest(args) -> None:
    from tabflow.streaming import ingest as landing

    spark = _session()
    land = {"news": landing.land_news, "prices": landing.land_prices, "readings": landing.land_readings}[args.feed]
    result = land(spark, args.source, args.output, args.checkpoint)
    print(json.dumps({"rows": result.input_rows}))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabflow", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name, fn, output_required=True):
        p = sub.add_parser(name)
        p.add_argument("--input", help="folder holding the input tables")
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                       help="tables stored as <name>.parquet or as headed <name>.csv")
        p.add_argument("--sales-exports", help="comma-separated sales export CSV files, instead of sale_records")
        p.add_argument("--output", required=output_required)
        p.set_defaults(fn=fn)
        return p

    job("monthly-category-profit", monthly_category_profit)
    job("retail-orders-cleaned", retail_orders_cleaned)
    p = job("asset-moving-averages", asset_moving_averages)
    p.add_argument("--continuous", action="store_true", help="do not restart the window each year")
    p.add_argument("--first-year", type=int, default=2018)
    p.add_argument("--last-year", type=int, default=2023)
    p = job("discount-summary", discount_summary, output_required=False)
    p.add_argument("--export", default="sales_1.csv")
    job("materialized-item-revenue", materialized_item_revenue)
    job("sales-exports-union", sales_exports_union)
    job("star-schema", star_schema)
    p = job("product-coverage", product_coverage)
    p.add_argument("--export", default="sales_1.csv")
    p = job("price-regression", price_regression, output_required=False)
    p.add_argument("--suburb", default="Kellmoor")
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("stream-temperature-alerts")
    p.add_argument("--readings", required=True, help="folder receiving headed CSV reading files")
    p.add_argument("--limits", required=True, help="headed CSV file or folder of device limits")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--exact", action="store_true", help="compare exact decimals, not whole degrees")
    p.add_argument("--once", action="store_true", help="process what is there now, then stop")
    p.add_argument("--trigger", default="10 seconds")
    p.set_defaults(fn=stream_temperature_alerts)

    p = sub.add_parser("stream", help="run a stream job over feed folders (or a topic)")
    p.add_argument("stream_job", choices=STREAM_JOBS)
    p.add_argument("--text", help="folder receiving text files")
    p.add_argument("--lookup", help="headed CSV of word,type (default: the built-in lookup)")
    p.add_argument("--news", help="folder receiving JSON-lines news files")
    p.add_argument("--prices", help="folder receiving headed CSV price files")
    p.add_argument("--readings", help="folder receiving headed CSV reading files")
    p.add_argument("--limits", help="headed CSV of device limits")
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic", help="Kafka topic")
    p.add_argument("--by-ticker", action="store_true")
    p.add_argument("--changes", action="store_true",
                   help="counting jobs: write only the counts each trigger changed, as a changelog")
    p.add_argument("--output", required=True, help="Parquet output folder")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is there now, then stop")
    p.add_argument("--trigger", default="10 seconds")
    p.set_defaults(fn=stream)

    p = sub.add_parser("ingest")
    p.add_argument("feed", choices=["news", "prices", "readings"])
    p.add_argument("--source", required=True, help="folder receiving the feed's files")
    p.add_argument("--output", required=True, help="Parquet table to append to")
    p.add_argument("--checkpoint", required=True)
    p.set_defaults(fn=ingest)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main(sys.argv[1:])
