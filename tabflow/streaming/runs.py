"""Stream jobs over the stored tables, each read as a stream and run to completion.

Every ``run_*`` function takes a session and the folder holding the tables, follows the
input tables as file streams, runs the job with ``availableNow`` into a fresh sink and
checkpoint under the session's shared checkpoint folder, and returns the landed result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabflow.session import read_table, run_dir
from tabflow.streaming import jobs
from tabflow.streaming.runner import run_available
from tabflow.streaming.sources import table_stream


def run_stream(spark: SparkSession, query: DataFrame, name: str, mode: str = "append") -> DataFrame:
    """Run ``query`` over the input available now and read back what it wrote."""
    folder = run_dir(spark, name)
    run_available(query, f"{folder}/out", f"{folder}/checkpoint", mode)
    return spark.read.parquet(f"{folder}/out")


def run_stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    lines = table_stream(spark, base, "text_lines")
    return run_stream(spark, jobs.word_count(lines), "stream_word_count", "complete")


def run_stream_word_type_count(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.word_type_count(table_stream(spark, base, "text_lines"), jobs.word_type_lookup_table(spark))
    return run_stream(spark, query, "stream_word_type_count", "complete")


def run_stream_word_type_lookup(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.word_types(table_stream(spark, base, "text_lines"), jobs.word_type_lookup_table(spark))
    return run_stream(spark, query, "stream_word_type_lookup")


def run_word_count_top_approx(spark: SparkSession, base: str) -> DataFrame:
    return jobs.top_words(read_table(spark, base, "text_lines"))


def run_device_limits_load(spark: SparkSession, base: str) -> DataFrame:
    return jobs.device_limits(read_table(spark, base, "device_limits"))


def _alerts(spark: SparkSession, base: str, exact: bool = False) -> DataFrame:
    busy = jobs.busy_keys(read_table(spark, base, "sensor_readings"), "device_id")
    return jobs.temperature_alerts(
        table_stream(spark, base, "sensor_readings"), read_table(spark, base, "device_limits"), exact=exact, busy=busy
    )


def run_stream_temperature_alerts(spark: SparkSession, base: str) -> DataFrame:
    return run_stream(spark, _alerts(spark, base), "stream_temperature_alerts")


def run_stream_temperature_alerts_decimal(spark: SparkSession, base: str) -> DataFrame:
    return run_stream(spark, _alerts(spark, base, exact=True), "stream_temperature_alerts_decimal")


def run_stream_alert_counts_by_device(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.alert_counts_by_device(_alerts(spark, base))
    return run_stream(spark, query, "stream_alert_counts_by_device", "complete")


def _joined(spark: SparkSession, base: str, join: Callable[..., DataFrame]) -> DataFrame:
    """``join`` of the price and news streams, with the tickers split that are busy in the stored prices."""
    busy = jobs.busy_keys(read_table(spark, base, "price_ticks"), "ticker")
    return join(table_stream(spark, base, "price_ticks"), table_stream(spark, base, "news_feed"), busy=busy)


def run_stream_price_news_join(spark: SparkSession, base: str) -> DataFrame:
    query = _joined(spark, base, jobs.price_news_join)
    return run_stream(spark, query, "stream_price_news_join")


def run_stream_news_price_interval_join(spark: SparkSession, base: str) -> DataFrame:
    query = _joined(spark, base, jobs.news_price_interval_join)
    return run_stream(spark, query, "stream_news_price_interval_join")


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "price_ticks")


def run_stream_sliding_price_average(spark: SparkSession, base: str) -> DataFrame:
    return run_stream(spark, jobs.windowed_price_average(_prices(spark, base)), "stream_sliding_price_average")


def run_stream_sliding_price_average_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.windowed_price_average(_prices(spark, base), by_ticker=True)
    return run_stream(spark, query, "stream_sliding_price_average_by_ticker")


def run_stream_tumbling_price_average(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.windowed_price_average(_prices(spark, base), slide=None)
    return run_stream(spark, query, "stream_tumbling_price_average")


def run_distinct_tickers_per_window_approx(spark: SparkSession, base: str) -> DataFrame:
    return jobs.distinct_tickers_per_window(read_table(spark, base, "price_ticks"))


def run_stream_news_count_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    query = jobs.news_count_by_ticker(table_stream(spark, base, "news_feed"))
    return run_stream(spark, query, "stream_news_count_by_ticker", "complete")


# ---------------------------------------------------------------- expected results in SQL
# Each statement gives, over the whole input tables, the final result of a stream job.

_DUCKDB_TOKENS = "SELECT unnest(string_split(value, ' ')) AS word FROM text_lines"
_DUCKDB_WORD_TYPES = (
    "SELECT * FROM (VALUES ('ta', 'group_a'), ('mo', 'group_a'), ('ri', 'group_a'), "
    "('le', 'group_b'), ('ka', 'group_b'), ('et', 'group_b')) v(word, type)"
)

STREAM_WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS count FROM ({_DUCKDB_TOKENS}) GROUP BY word"

STREAM_WORD_TYPE_COUNT_SQL = f"""
SELECT l.type, COUNT(*) AS count
FROM ({_DUCKDB_TOKENS}) t LEFT JOIN ({_DUCKDB_WORD_TYPES}) l ON t.word = l.word
GROUP BY l.type
"""

STREAM_WORD_TYPE_LOOKUP_SQL = f"""
SELECT t.word, l.type FROM ({_DUCKDB_TOKENS}) t LEFT JOIN ({_DUCKDB_WORD_TYPES}) l ON t.word = l.word
"""


def _duckdb_whole(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _duckdb_decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST(trim({c}) AS DECIMAL(38,18)) END"
    )


DEVICE_LIMITS_LOAD_SQL = f"SELECT device_id, {_duckdb_whole('max_temp')} AS max_temp FROM device_limits"


def _alerts_sql(value, returned: str) -> str:
    return f"""
SELECT r.device_id, CAST(r.temperature AS {returned}) AS temperature, r.timestamp, CAST(l.max_temp AS {returned}) AS max_temp
FROM (SELECT device_id, {value('temperature')} AS temperature, timestamp FROM sensor_readings) r
JOIN (SELECT device_id, {value('max_temp')} AS max_temp FROM device_limits) l ON r.device_id = l.device_id
WHERE r.temperature > l.max_temp
"""


STREAM_TEMPERATURE_ALERTS_SQL = _alerts_sql(_duckdb_whole, "BIGINT")
STREAM_TEMPERATURE_ALERTS_DECIMAL_SQL = _alerts_sql(_duckdb_decimal, "DECIMAL(18,3)")
STREAM_ALERT_COUNTS_BY_DEVICE_SQL = (
    f"SELECT device_id, COUNT(*) AS alerts FROM ({STREAM_TEMPERATURE_ALERTS_SQL}) GROUP BY device_id"
)

STREAM_PRICE_NEWS_JOIN_SQL = """
SELECT p.ticker, p.price, p.price_time, n.news, n.date_of_news
FROM price_ticks p JOIN news_feed n ON p.ticker = n.ticker
"""

STREAM_NEWS_PRICE_INTERVAL_JOIN_SQL = """
SELECT p.ticker, p.price, p.price_time, n.news, n.date_of_news
FROM price_ticks p JOIN news_feed n ON p.ticker = n.ticker
 AND p.price_time >= n.date_of_news AND p.price_time <= n.date_of_news + INTERVAL 1 HOUR
"""

STREAM_NEWS_COUNT_BY_TICKER_SQL = "SELECT ticker, COUNT(*) AS count FROM news_feed GROUP BY ticker"

_DUCKDB_PRICE = (
    "CASE WHEN regexp_matches(trim(replace(price, ',', '')), "
    "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(trim(replace(price, ',', '')) AS DOUBLE) END"
)


def _window_avg_sql(size_min: int, slide_min: int, by_ticker: bool) -> str:
    size, slide = size_min * 60_000_000, slide_min * 60_000_000
    offsets = ", ".join(str(-k * slide) for k in range(size // slide))
    key = ", ticker" if by_ticker else ""
    return f"""
WITH rows_ AS (
  SELECT ticker, {_DUCKDB_PRICE} AS v, epoch_us(price_time) AS us FROM price_ticks WHERE price_time IS NOT NULL),
win AS (
  SELECT ticker, v, (us // {slide}) * {slide} + o AS s FROM rows_, unnest([{offsets}]) AS t(o))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + {size}) AS window_end{key}, AVG(v) AS avg_price
FROM win
WHERE s + {size} <= (SELECT max(us) FROM rows_) - 60000000
GROUP BY s{key}
"""


STREAM_SLIDING_PRICE_AVERAGE_SQL = _window_avg_sql(10, 5, False)
STREAM_SLIDING_PRICE_AVERAGE_BY_TICKER_SQL = _window_avg_sql(10, 5, True)
STREAM_TUMBLING_PRICE_AVERAGE_SQL = _window_avg_sql(10, 10, False)

DISTINCT_TICKERS_PER_WINDOW_APPROX_SQL = """
SELECT make_timestamp((epoch_us(price_time) // 600000000) * 600000000) AS window_start,
       COUNT(*) AS ticks, CAST(COUNT(DISTINCT ticker) AS DOUBLE) AS distinct_tickers
FROM price_ticks WHERE price_time IS NOT NULL
GROUP BY 1
"""

WORD_COUNT_TOP_APPROX_SQL = f"""
SELECT word, COUNT(*) AS count FROM ({_DUCKDB_TOKENS}) GROUP BY word ORDER BY count DESC, word ASC LIMIT 20
"""
