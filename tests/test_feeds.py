"""Feed reports on small made-up events, compared with hand-worked results and plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabflow.operators.asof import latest_at
from tabflow.operators.spells import number_spells
from tabflow.plans import feeds

TICK = "ticker string, price string, price_time timestamp"
NEWS = "ticker string, news string, date_of_news timestamp"
READING = "device_id string, temperature string, timestamp timestamp"


def at(minute, second=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minute, seconds=second)


def test_prices_around_news(spark):
    ticks = [("K", "10", at(0)), ("K", "12", at(0)), ("K", "n/a", at(5)), ("K", "20", at(65)), ("K", "30", at(66)), ("k", "99", at(5)),
             ("Z", "0", at(1)), ("Z", "7", at(3)), (None, "5", at(1)), ("K", "40", None)]
    news = [("K", "a", at(5)), ("K", "a", at(5)), ("K", "b", at(6)), ("K", "c", at(200)), ("Z", None, at(2)), (None, "d", at(5)),
            ("K", "e", None), ("Q", "f", at(5))]
    out = feeds.news_price_reaction(spark.createDataFrame(news, NEWS), spark.createDataFrame(ticks, TICK)).collect()
    got = [(r.ticker, r.news, r.price_before, r.price_after, r.price_ratio) for r in out]
    expected = [
        ("K", "a", 12.0, 20.0, 20 / 12), ("K", "a", 12.0, 20.0, 20 / 12), ("K", "b", 12.0, 30.0, 2.5), ("K", "c", 30.0, None, None),
        ("Z", None, 0.0, 7.0, None), (None, "d", None, None, None), ("K", "e", None, None, None), ("Q", "f", None, None, None),
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block", [1, 60, 100_000])
def test_latest_events_do_not_depend_on_the_blocks(spark, block):
    rng = random.Random(3)
    events = [(rng.choice("ab"), at(0, rng.randrange(900)), float(rng.randrange(9))) for _ in range(200)]
    asked = [(rng.choice("abc"), at(0, rng.randrange(1000)), i) for i in range(100)]
    out = latest_at(spark.createDataFrame(asked, "k string, t timestamp, i int"), spark.createDataFrame(events, "k string, time timestamp, value double"),
                    "k", "t", "time", "value", "found", block)
    expected = {i: max(((e[1], e[2]) for e in events if e[0] == k and e[1] <= t), default=None) for k, t, i in asked}
    assert {r.i: r.found and tuple(r.found) for r in out.collect()} == expected


@pytest.mark.parametrize("block", [1, 7, 100_000])
def test_spells_cross_the_borders_of_blocks(spark, block):
    rng = random.Random(4)
    rows = [(k, at(0, s), rng.random() < 0.3) for k in "ab" for s in range(120)]
    numbered = number_spells(spark.createDataFrame(rows, "k string, t timestamp, stop boolean"), "k", "t", F.col("stop"), "n", block)
    expected = {(k, t): sum(s for j, u, s in rows if j == k and u <= t) for k, t, _ in rows}
    assert {(r.k, r.t): r.n for r in numbered.collect()} == expected


def test_incidents_of_a_device(spark):
    readings = [("d", "31", at(0)), ("d", "33.9", at(59)), ("d", "20", at(59)), ("d", "32", at(61)), ("d", "30.9", at(62)), ("d", "40", at(500)),
                ("d", "40", at(500)), ("d", "ERR", at(501)), ("d", "99", None), ("x", "99", at(0)), ("y", "99", at(0))]
    limits = [("d", "30.5"), ("d", "35"), ("d", None), ("y", "n/a")]
    out = feeds.overheating_incidents(spark.createDataFrame(readings, READING), spark.createDataFrame(limits, "device_id string, max_temp string"))
    assert sorted(tuple(r) for r in out.collect()) == [("d", at(0), at(61), 3, 33, 30), ("d", at(500), at(500), 1, 40, 30)]
    assert dict(out.dtypes) == {"device_id": "string", "started_at": "timestamp", "ended_at": "timestamp", "readings": "bigint", "peak": "bigint", "max_temp": "bigint"}


def test_bars_use_utc_days_in_any_time_zone(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    ticks = [(" k ", "5", 0), ("K", "4", 0), ("k", "1,000", 40_000), ("K", "6", 86_399), ("K", "7", 86_399), ("K", "8", 86_400), ("K", "", 5)]
    rows = other.createDataFrame(ticks, "ticker string, price string, s long").withColumn("price_time", F.timestamp_seconds("s")).drop("s")
    out = sorted(tuple(r) for r in feeds.daily_price_bars(rows).collect())
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert out == [("K", first, 4.0, 1000.0, 4.0, 7.0, 5), ("K", second, 8.0, 8.0, 8.0, 8.0, 1)]
