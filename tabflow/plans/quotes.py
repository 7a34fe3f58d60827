"""Daily quote series: coin text cleaning and row-count moving averages.

``equity_quotes`` holds numeric daily bars per symbol; ``coin_quotes`` is a text export
(MM/dd/yyyy dates, comma-grouped prices, '-' when missing), newest first.  Averages
are over rows, not calendar days: the mean of the non-null values among a row and the
rows before it in date order, optionally restarting each calendar year.

Each window partition is one series (a symbol, or a symbol and a year), so its size is
bounded by the calendar rather than by the table: the tables grow by symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.cleaning import parse_date_padded, plain_decimal_text, safe_ratio, strip_chars
from tabflow.operators.windows import moving_average
from tabflow.session import checkpointed, read_table, run_dir, stored

EQUITY_TIES = ["open", "high", "low", "close", "adj_close", "volume"]
COIN_TIES = ["price", "open", "high", "low"]


def equity_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "equity_quotes")


def coin_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "coin_quotes")


def grouped_number(c: str) -> Column:
    """Text with thousands commas read as a plain decimal number (double); else NULL."""
    return plain_decimal_text(strip_chars(c, ",")).cast("double")


def coin_quotes_cleaned(coins: DataFrame) -> DataFrame:
    """Coin quotes with strict MM/dd/yyyy dates and numeric price, open, high and low."""
    return coins.select(
        "symbol",
        parse_date_padded("date").alias("date"),
        *[grouped_number(c).alias(c) for c in ("price", "open", "high", "low")],
    )


def run_coin_quotes_cleaned(spark: SparkSession, base: str) -> DataFrame:
    return coin_quotes_cleaned(coin_table(spark, base))


_DUCKDB_NUMBER = (
    "CASE WHEN regexp_matches(trim(replace({c}, ',', '')), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    "THEN CAST(trim(replace({c}, ',', '')) AS DOUBLE) END AS {c}"
)

_DUCKDB_COINS = f"""
SELECT symbol,
  CASE WHEN regexp_matches(date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
       THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
  {_DUCKDB_NUMBER.format(c="price")}, {_DUCKDB_NUMBER.format(c="open")},
  {_DUCKDB_NUMBER.format(c="high")}, {_DUCKDB_NUMBER.format(c="low")}
FROM coin_quotes
"""

COIN_QUOTES_CLEANED_SQL = _DUCKDB_COINS


def symbol_moving_averages(equity: DataFrame, rows: int = 20) -> DataFrame:
    """20-row average of the close per symbol, restarting each calendar year."""
    series = equity.withColumn("year", F.year("date").cast("int"))
    avg = moving_average(series, "close", "date", ["symbol", "year"], rows, "avg_20", EQUITY_TIES)
    return avg.select("symbol", "date", "year", "close", "avg_20")


def coin_moving_averages(coins_clean: DataFrame, rows: int = 20) -> DataFrame:
    """20-row average of the price per coin, restarting each calendar year; undated rows left out."""
    series = coins_clean.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int"))
    avg = moving_average(series, "price", "date", ["symbol", "year"], rows, "avg_20", COIN_TIES)
    return avg.select("symbol", "date", "year", "price", "avg_20")


def run_symbol_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return symbol_moving_averages(equity_table(spark, base))


def run_coin_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return coin_moving_averages(coin_quotes_cleaned(coin_table(spark, base)))


def _window_sql(value: str, ties: list[str], restart: bool) -> str:
    part = "PARTITION BY symbol, year(date)" if restart else "PARTITION BY symbol"
    order = ", ".join(["date"] + [f"{t} ASC NULLS FIRST" for t in ties])
    return f"AVG({value}) OVER ({part} ORDER BY {order} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"


SYMBOL_MOVING_AVERAGES_SQL = f"""
SELECT symbol, date, CAST(year(date) AS INTEGER) AS year, close,
       {_window_sql("close", EQUITY_TIES, True)} AS avg_20
FROM equity_quotes
"""

COIN_MOVING_AVERAGES_SQL = f"""
SELECT symbol, date, CAST(year(date) AS INTEGER) AS year, price,
       {_window_sql("price", COIN_TIES, True)} AS avg_20
FROM ({_DUCKDB_COINS}) WHERE date IS NOT NULL
"""

# ---------------------------------------------------------------- signals


def daily_values(equity: DataFrame, coins_clean: DataFrame) -> DataFrame:
    """One value per market, symbol and date: the equity's close or the coin's price, the largest if there are several."""
    values = equity.select(F.lit("equity").alias("market"), "symbol", "date", F.col("close").alias("value")).unionByName(
        coins_clean.select(F.lit("coin").alias("market"), "symbol", "date", F.col("price").alias("value"))
    )
    known = values.where(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    return known.groupBy("market", "symbol", "date").agg(F.max("value").alias("value"))


def moving_average_signals(values: DataFrame, rows: int = 20, tolerance: float = 1e-9) -> DataFrame:
    """The days on which a value crosses its moving average, with ``signal`` 'up' or 'down'.

    Averages restart each calendar year.  A day is compared with the last day of that year
    that was clearly above or below its average, so days equal to the average in between
    neither hide a crossing nor make one.
    """
    series = ["market", "symbol", F.year("date")]
    averaged = moving_average(values, "value", "date", series, rows, "avg_20")
    gap = F.col("value") - F.col("avg_20")
    side = F.when(F.abs(gap) <= tolerance * F.abs("avg_20"), None).when(gap > 0, "up").otherwise("down")
    earlier = Window.partitionBy(*series).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sided = averaged.withColumn("signal", side)
    known = sided.withColumn("last_side", F.last("signal", ignorenulls=True).over(earlier))
    return known.where(F.col("signal") != F.col("last_side")).drop("last_side")


def run_moving_average_signals(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_signals(daily_values(equity_table(spark, base), coin_quotes_cleaned(coin_table(spark, base))))


def signal_returns(values: DataFrame, signals: DataFrame) -> DataFrame:
    """What 1 in cash became by following ``signals``, and by holding the asset all the time.

    Everything is bought on 'up' and sold on 'down', at that day's value; a second 'up' or
    'down' in a row changes nothing.  What is still held at the end counts at the latest
    value.  A growth that would divide by a value of 0 is null.
    """
    series = ["market", "symbol"]
    in_order = Window.partitionBy(*series).orderBy("date")
    turns = signals.withColumn("last_signal", F.lag("signal").over(in_order)).where(~F.col("signal").eqNullSafe(F.col("last_signal")))
    trades = turns.withColumn("sold_at", F.lead("value").over(in_order)).where(F.col("signal") == "up")
    ends = values.groupBy(*series).agg(F.min_by("value", "date").alias("first_value"), F.max_by("value", "date").alias("last_value"))
    held = ends.join(trades.select(*series, F.col("value").alias("bought_at"), "sold_at"), series, "left")
    growth = safe_ratio(F.coalesce("sold_at", "last_value"), F.col("bought_at"))
    traded = held.groupBy(*series, "first_value", "last_value").agg(
        F.count("bought_at").alias("purchases"), F.count(growth).alias("counted"), F.product(growth).alias("product")
    )
    signal_growth = F.when(F.col("purchases") == 0, 1.0).when(F.col("counted") == F.col("purchases"), F.col("product"))
    return traded.select(*series, "purchases", signal_growth.alias("signal_growth"), safe_ratio("last_value", "first_value").alias("hold_growth"))


def run_signal_returns(spark: SparkSession, base: str) -> DataFrame:
    values = stored(daily_values(equity_table(spark, base), coin_quotes_cleaned(coin_table(spark, base))), "daily_values")
    return signal_returns(values, moving_average_signals(values))


_DUCKDB_VALUES = f"""
SELECT market, symbol, date, MAX(value) AS value FROM (
  SELECT 'equity' AS market, symbol, date, close AS value FROM equity_quotes
  UNION ALL SELECT 'coin', symbol, date, price FROM ({_DUCKDB_COINS}))
WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

MOVING_AVERAGE_SIGNALS_SQL = f"""
WITH averaged AS (
  SELECT *, AVG(value) OVER (PARTITION BY market, symbol, year(date) ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_20
  FROM ({_DUCKDB_VALUES})),
sided AS (
  SELECT *, CASE WHEN abs(value - avg_20) <= 1e-9 * abs(avg_20) THEN NULL WHEN value > avg_20 THEN 'up' ELSE 'down' END AS signal
  FROM averaged),
known AS (SELECT *, LAG(signal) OVER (PARTITION BY market, symbol, year(date) ORDER BY date) AS last_side FROM sided WHERE signal IS NOT NULL)
SELECT market, symbol, date, value, avg_20, signal FROM known WHERE signal <> last_side
"""

SIGNAL_RETURNS_SQL = f"""
WITH turns AS (
  SELECT *, LAG(signal) OVER (PARTITION BY market, symbol ORDER BY date) AS last_signal FROM ({MOVING_AVERAGE_SIGNALS_SQL})),
trades AS (
  SELECT *, LEAD(value) OVER (PARTITION BY market, symbol ORDER BY date) AS sold_at FROM turns WHERE signal IS DISTINCT FROM last_signal),
ends AS (SELECT market, symbol, arg_min(value, date) AS first_value, arg_max(value, date) AS last_value FROM ({_DUCKDB_VALUES}) GROUP BY ALL)
SELECT e.market, e.symbol, COUNT(t.value) AS purchases,
       CASE WHEN COUNT(t.value) = 0 THEN 1.0
            WHEN MIN(abs(t.value)) > 0 THEN product(COALESCE(t.sold_at, e.last_value) / t.value) END AS signal_growth,
       CASE WHEN e.first_value <> 0 THEN e.last_value / e.first_value END AS hold_growth
FROM ends e LEFT JOIN trades t ON t.market = e.market AND t.symbol = e.symbol AND t.signal = 'up'
GROUP BY e.market, e.symbol, e.first_value, e.last_value
"""

# ---------------------------------------------------------------- three-asset report

# The report's assets: output prefix, source ("equity" or "coin"), symbol, value column.
REPORT_ASSETS = (
    ("kvx", "equity", "KVX", "close"),
    ("nova", "coin", "NOVA", "price"),
    ("flux", "coin", "FLUX", "price"),
)


def _asset_series(
    rows: DataFrame, prefix: str, value: str, ties: list[str], n: int, restart: bool
) -> DataFrame:
    parts = ["symbol", F.year("date")] if restart else ["symbol"]
    avg = moving_average(rows, value, "date", parts, n, "__avg", ties)
    return avg.select(
        "date",
        F.col("high").alias(f"{prefix}_high"),
        F.col("__avg").alias(f"{prefix}_20day_avg"),
        F.col("low").alias(f"{prefix}_low"),
    )


def asset_moving_averages(
    equity: DataFrame,
    coins_clean: DataFrame,
    assets=REPORT_ASSETS,
    rows: int = 20,
    restart: bool = True,
    years: tuple[int, int] = (2018, 2023),
) -> DataFrame:
    """Moving averages of several assets side by side on the dates all of them share.

    Each asset's average runs over all its rows (repeats included) before the dates are
    matched, so dates that other assets lack still feed it.  Matching is an inner join
    on the date keeping every combination; only ``years`` remain.  With ``restart`` the
    window restarts each calendar year, otherwise it runs over the whole history.
    """
    lo, hi = years
    inputs = []
    for prefix, source, symbol, value in assets:
        if source == "equity":
            rows_ = equity.where(F.col("symbol") == symbol)
            ties = EQUITY_TIES
        else:
            rows_ = coins_clean.where((F.col("symbol") == symbol) & F.col("date").isNotNull())
            ties = COIN_TIES
        if restart:
            # Windows restart each January, so rows outside the years never reach a kept row.
            rows_ = rows_.where(F.col("date").between(f"{lo}-01-01", f"{hi}-12-31"))
        inputs.append((rows_, prefix, value, ties))
    series = [_asset_series(r, p, v, t, rows, restart) for r, p, v, t in inputs]
    joined = series[0]
    for s in series[1:]:
        joined = joined.join(s, "date", "inner")
    joined = joined.where(F.year("date").between(lo, hi))
    value_cols = [c for c in joined.columns if c != "date"]
    return joined.select(F.year("date").cast("int").alias("Year"), "date", *value_cols)


def write_asset_report(report: DataFrame, path: str) -> None:
    """Write the report as a headed CSV folder, replacing earlier output."""
    report.write.mode("overwrite").option("header", True).csv(path)


def _written_report(spark: SparkSession, base: str, restart: bool) -> DataFrame:
    """The report over the tables in ``base``, written to a new run folder and returned."""
    equity, coins = equity_table(spark, base), coin_quotes_cleaned(coin_table(spark, base))
    report = checkpointed(asset_moving_averages(equity, coins, restart=restart))
    write_asset_report(report, run_dir(spark, "asset_moving_averages"))
    return report


def run_asset_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return _written_report(spark, base, restart=True)


def run_asset_moving_averages_continuous(spark: SparkSession, base: str) -> DataFrame:
    return _written_report(spark, base, restart=False)


def _asset_report_sql(restart: bool) -> str:
    parts = []
    for prefix, source, symbol, value in REPORT_ASSETS:
        src = "equity_quotes" if source == "equity" else f"({_DUCKDB_COINS})"
        ties = EQUITY_TIES if source == "equity" else COIN_TIES
        parts.append(
            f"{prefix} AS (SELECT date, high, low, {_window_sql(value, ties, restart)} AS a "
            f"FROM {src} WHERE symbol = '{symbol}' AND date IS NOT NULL)"
        )
    return f"""
WITH {", ".join(parts)}
SELECT CAST(year(kvx.date) AS INTEGER) AS "Year", kvx.date,
       kvx.high AS kvx_high, kvx.a AS kvx_20day_avg, kvx.low AS kvx_low,
       nova.high AS nova_high, nova.a AS nova_20day_avg, nova.low AS nova_low,
       flux.high AS flux_high, flux.a AS flux_20day_avg, flux.low AS flux_low
FROM kvx JOIN nova ON kvx.date = nova.date JOIN flux ON kvx.date = flux.date
WHERE year(kvx.date) BETWEEN 2018 AND 2023
"""


ASSET_MOVING_AVERAGES_SQL = _asset_report_sql(True)
ASSET_MOVING_AVERAGES_CONTINUOUS_SQL = _asset_report_sql(False)
