"""Reports over the stored news, price and sensor feeds.

``news_feed``, ``price_ticks`` and ``sensor_readings`` hold events as they arrived: late,
repeated, and with values that do not parse.  One ticker or device may send a third of all
events, so series are worked on in blocks of time, never one key to a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.cleaning import number_value, safe_ratio, whole_value
from tabflow.operators.asof import latest_at
from tabflow.operators.spells import number_spells
from tabflow.session import read_table

MICROS_PER_DAY = 86_400_000_000


def valued_ticks(prices: DataFrame) -> DataFrame:
    """Ticks that have a time and a price that reads as a number, as ``ticker``, ``price_time`` and ``value``."""
    return prices.select("ticker", "price_time", number_value("price").alias("value")).dropna(subset=["price_time", "value"])


def news_price_reaction(news: DataFrame, prices: DataFrame, within: str = "1 HOUR") -> DataFrame:
    """Every news item with the ticker's last price up to it and the last one ``within`` the time after it.

    The price after a news item is the latest one at the end of that time, unless it is
    older than the news.  Both prices are therefore found by the same search, once per
    ticker and time of news.  Items without a ticker or time keep null prices.
    """
    times = news.select("ticker", "date_of_news").dropna().distinct()
    ahead = F.explode(F.array(F.lit(False), F.lit(True))).alias("ahead")
    asked = times.select("ticker", "date_of_news", ahead)
    later = F.col("date_of_news") + F.expr(f"INTERVAL {within}")
    asked = asked.withColumn("asked_at", F.when(F.col("ahead"), later).otherwise(F.col("date_of_news")))
    found = latest_at(asked, valued_ticks(prices), "ticker", "asked_at", "price_time", "value", "tick")
    after = F.col("ahead") & (F.col("tick.time") > F.col("date_of_news"))
    reactions = found.groupBy("ticker", "date_of_news").agg(
        F.max(F.when(~F.col("ahead"), F.col("tick.value"))).alias("price_before"),
        F.max(F.when(after, F.col("tick.value"))).alias("price_after"),
    )
    joined = news.join(reactions, ["ticker", "date_of_news"], "left")
    return joined.select(
        "ticker", "news", "date_of_news", "price_before", "price_after", safe_ratio("price_after", "price_before").alias("price_ratio")
    )


def overheating_incidents(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """When each device was above its limit: one row per unbroken run of readings above it.

    Temperatures and limits are whole degrees; of several limits the lowest counts, and of
    several readings at one time the highest.  A reading at or below the limit ends an
    incident, a pause does not.
    """
    lowest = limits.groupBy("device_id").agg(F.min(whole_value("max_temp")).alias("max_temp")).dropna()
    typed = readings.select("device_id", "timestamp", whole_value("temperature").alias("temperature")).dropna()
    highest = typed.groupBy("device_id", "timestamp").agg(F.max("temperature").alias("temperature"))
    measured = highest.join(lowest, "device_id")
    cool = F.col("temperature") <= F.col("max_temp")
    numbered = number_spells(measured, "device_id", "timestamp", cool, "spell")
    incidents = numbered.where(~cool).groupBy("device_id", "max_temp", "spell").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("peak"),
    )
    return incidents.select("device_id", "started_at", "ended_at", "readings", "peak", "max_temp")


def daily_price_bars(prices: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of every symbol and UTC day.

    Symbols are tickers in upper case without surrounding blanks.  Of several ticks at a
    day's first or last time, the opening price is the lowest and the closing price the
    highest.  First and last are minima and maxima of (time, value), so a busy symbol is
    reduced to one row a task before the shuffle.
    """
    ticks = valued_ticks(prices)
    day = F.date_from_unix_date(F.floor(F.unix_micros("price_time") / MICROS_PER_DAY).cast("int"))
    moment = F.struct("price_time", "value")
    bars = ticks.groupBy(F.upper(F.trim("ticker")).alias("symbol"), day.alias("date")).agg(
        F.min(moment)["value"].alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max(moment)["value"].alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars


def run_news_price_reaction(spark: SparkSession, base: str) -> DataFrame:
    return news_price_reaction(read_table(spark, base, "news_feed"), read_table(spark, base, "price_ticks"))


def run_overheating_incidents(spark: SparkSession, base: str) -> DataFrame:
    return overheating_incidents(read_table(spark, base, "sensor_readings"), read_table(spark, base, "device_limits"))


def run_daily_price_bars(spark: SparkSession, base: str) -> DataFrame:
    return daily_price_bars(read_table(spark, base, "price_ticks"))


_DUCKDB_TICKS = """
SELECT * FROM (
  SELECT ticker, price_time,
         CASE WHEN regexp_matches(trim(replace(price, ',', '')), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(replace(price, ',', '')) AS DOUBLE) END AS v
  FROM price_ticks) WHERE v IS NOT NULL AND price_time IS NOT NULL
"""

NEWS_PRICE_REACTION_SQL = f"""
WITH ticks AS (SELECT ticker, price_time, MAX(v) AS v FROM ({_DUCKDB_TICKS}) GROUP BY ALL),
found AS (
  SELECT n.*, b.v AS price_before, CASE WHEN a.price_time > n.date_of_news THEN a.v END AS price_after
  FROM news_feed n
  ASOF LEFT JOIN ticks b ON n.ticker = b.ticker AND n.date_of_news >= b.price_time
  ASOF LEFT JOIN ticks a ON n.ticker = a.ticker AND n.date_of_news + INTERVAL 1 HOUR >= a.price_time)
SELECT ticker, news, date_of_news, price_before, price_after,
       CASE WHEN price_before <> 0 THEN price_after / price_before END AS price_ratio
FROM found
"""


def _duckdb_whole(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


OVERHEATING_INCIDENTS_SQL = f"""
WITH lowest AS (SELECT device_id, MIN({_duckdb_whole("max_temp")}) AS max_temp FROM device_limits GROUP BY 1),
measured AS (
  SELECT r.device_id, r.timestamp, MAX({_duckdb_whole("temperature")}) AS temperature, ANY_VALUE(l.max_temp) AS max_temp
  FROM sensor_readings r JOIN lowest l ON r.device_id = l.device_id
  WHERE l.max_temp IS NOT NULL AND r.timestamp IS NOT NULL AND {_duckdb_whole("temperature")} IS NOT NULL
  GROUP BY 1, 2),
numbered AS (
  SELECT *, SUM(CASE WHEN temperature <= max_temp THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY timestamp) AS spell
  FROM measured)
SELECT device_id, MIN(timestamp) AS started_at, MAX(timestamp) AS ended_at, COUNT(*) AS readings,
       MAX(temperature) AS peak, MAX(max_temp) AS max_temp
FROM numbered WHERE temperature > max_temp
GROUP BY device_id, spell
"""

DAILY_PRICE_BARS_SQL = f"""
WITH ticks AS (SELECT upper(trim(ticker, ' ')) AS symbol, CAST(price_time AT TIME ZONE 'UTC' AS DATE) AS date, price_time, v FROM ({_DUCKDB_TICKS})),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY price_time, v) AS place,
         ROW_NUMBER() OVER (PARTITION BY symbol, date ORDER BY price_time DESC, v DESC) AS place_back
  FROM ticks)
SELECT symbol, date, MAX(v) FILTER (place = 1) AS open, MAX(v) AS high, MIN(v) AS low,
       MAX(v) FILTER (place_back = 1) AS close, COUNT(*) AS ticks
FROM placed GROUP BY symbol, date
"""
