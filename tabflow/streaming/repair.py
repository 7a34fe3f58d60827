"""Pairs of news and prices that their streamed join lost, because a row arrived behind the watermark.

A row is discarded if its time is at or before the watermark that the join had reached when
the row's delivery arrived.  :func:`~tabflow.streaming.runner.run_available` reports that
watermark after every delivery, so the discarded rows can be told from the stored deliveries
and only their pairs have to be made up for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_SCHEMA = "ticker string, price string, price_time timestamp, news string, date_of_news timestamp"

_LATE, _BLOCK, _REACHED = "__tabflow_late", "__tabflow_block", "__tabflow_reached"


def _told_late(rows: DataFrame, time: str, watermarks: DataFrame, delivery: str) -> DataFrame:
    """Rows with a ticker and a time, and whether they came too late."""
    reached = watermarks.select(delivery, F.col("watermark").alias(_REACHED))
    late = F.coalesce(F.col(time) <= F.col(_REACHED), F.lit(False))
    return rows.dropna(subset=["ticker", time]).join(reached, delivery, "left").withColumn(_LATE, late).drop(_REACHED, delivery)


def _pairs_within(prices: DataFrame, news: DataFrame, seconds: int) -> DataFrame:
    """Prices with the same ticker's news from up to ``seconds`` before them.

    Tickers are joined block by block of time, so a busy one spreads over many tasks.
    """
    micros = seconds * 1_000_000
    priced = prices.withColumn(_BLOCK, F.floor(F.unix_micros("price_time") / micros))
    first = F.floor(F.unix_micros("date_of_news") / micros)
    told = news.withColumn(_BLOCK, F.explode(F.array(first, first + 1)))
    apart = F.unix_micros("price_time") - F.unix_micros("date_of_news")
    return priced.join(told, ["ticker", _BLOCK]).where(apart.between(0, micros)).select("ticker", "price", "price_time", "news", "date_of_news")


def lost_pairs(prices: DataFrame, news: DataFrame, watermarks: DataFrame, delivery: str = "drop_no", seconds: int = 3600) -> DataFrame:
    """The pairs in which at least one row was discarded, one row per pair, repeats multiplying.

    ``prices`` and ``news`` are all rows delivered, with the number of their ``delivery``.
    ``watermarks`` holds one row per delivery: its number and the ``watermark`` that the join
    had reached when it arrived, null before the first one.  Rows without a ticker or time
    have no pairs.
    """
    prices, news = _told_late(prices, "price_time", watermarks, delivery), _told_late(news, "date_of_news", watermarks, delivery)
    late_prices = _pairs_within(prices.where(_LATE).drop(_LATE), news.drop(_LATE), seconds)
    late_news = _pairs_within(prices.where(~F.col(_LATE)).drop(_LATE), news.where(_LATE).drop(_LATE), seconds)
    return late_prices.unionByName(late_news)


def add_lost_pairs(pairs: DataFrame, path: str) -> None:
    """Add ``pairs`` to those that the streamed join stored at ``<path>/streamed``."""
    pairs.write.parquet(f"{path}/late")


def read_pairs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The streamed pairs and those added later; together they are all pairs of the two feeds, each once."""
    streamed, late = (spark.read.schema(PAIR_SCHEMA).parquet(f"{path}/{part}") for part in ("streamed", "late"))
    return streamed, late
