"""Signal returns, baskets, yearly star loads and comparable sales on small made-up rows, against plain Python."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabflow.operators.nearby import nearest_places
from tabflow.plans import housing, quotes, retail, warehouse

VALUES = "market string, symbol string, date date, value double"
TESTING = "date date, state string, total_samples double, negative double, positive double"


def day(n):
    return dt.date(2022, 1, 1) + dt.timedelta(days=n)


def test_returns_follow_the_signals(spark):
    values = [("equity", s, day(n), v) for s, series in {"A": [2.0, 4.0, 8.0, 6.0, 5.0, 10.0], "B": [0.0, 1.0], "C": [3.0], "D": [1.0, 0.0, 5.0]}.items()
              for n, v in enumerate(series)]
    signals = [("A", 0, 2.0, "down"), ("A", 1, 4.0, "up"), ("A", 2, 8.0, "up"), ("A", 3, 6.0, "down"), ("A", 4, 5.0, "up"), ("D", 1, 0.0, "up")]
    out = quotes.signal_returns(
        spark.createDataFrame(values, VALUES),
        spark.createDataFrame([("equity", s, day(n), v, signal) for s, n, v, signal in signals], VALUES + ", signal string"),
    )
    # A is bought at 4, sold at 6, bought at 5 and held to 10; D is bought at 0.
    assert {r.symbol: tuple(r)[2:] for r in out.collect()} == {"A": (2, 3.0, 5.0), "B": (0, 1.0, None), "C": (0, 1.0, 1.0), "D": (1, None, 5.0)}


@pytest.mark.parametrize("orders", [0, 1, 100, 700])
def test_baskets_equal_counting_every_set(spark, orders):
    rng = random.Random(orders)
    names = [" Pens", "pens ", "INK", "ink", "Paper", "Tape", "", "  ", None]
    lines = [(f"o{n}", rng.choice(names)) for n in range(orders) for _ in range(rng.randrange(1, 6))]
    # A pair in exactly one order of a hundred.
    lines = [x for x in lines if x[0] >= f"o{orders // 100}"] + [(f"o-{n}", i) for n in range(orders // 100) for i in ("rare", "pair")]
    baskets = {}
    for order, item in lines:
        if item and item.strip():
            baskets.setdefault(order, set()).add(item.strip().lower())
    counts = {}
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            for held in combinations(sorted(basket), size):
                counts[held] = counts.get(held, 0) + 1
    total = len(baskets)
    expected = {s: (n, n / total, n / total / math.prod(counts[i,] / total for i in s)) for s, n in counts.items() if len(s) > 1 and 100 * n >= total}
    out = retail.frequently_bought_together(spark.createDataFrame(lines, "order_id string, sub_category string"))
    got = {tuple(r.sub_categories): tuple(r)[1:] for r in out.collect()}
    assert got.keys() == expected.keys()
    assert all(got[s] == pytest.approx(expected[s]) for s in got)


def test_yearly_loads_keep_ids_and_facts(spark, tmp_path):
    rows = [(dt.date(y, m, 1), s, float(m), None, 1.0) for y, states in {2020: ["b", "", None], 2021: ["a", "b", " b", None], 2023: ["B", "a"]}.items()
            for s in states for m in (1, 1, 12)]
    testing, out = spark.createDataFrame(rows, TESTING), str(tmp_path / "star")
    assert warehouse.add_year(spark, testing, 2020, out)
    first = {r.State: r.StateId for r in warehouse.read_growing_star(spark, out)[1].collect()}
    report = warehouse.star_schema_yearly_loads(spark, testing, out).collect()
    assert not warehouse.add_year(spark, testing, 2021, out)

    dates, states, facts = warehouse.read_growing_star(spark, out)
    ids = {r.State: r.StateId for r in states.collect()}
    assert set(ids) == {None, "", "a", "b", " b", "B"} and len(set(ids.values())) == states.count() == 6
    assert first.items() <= ids.items()
    assert {(r.year, r.State): (r.StateId, r.facts) for r in report} == {(d.year, s): (ids[s], 3) for d, s, *_ in rows if s is not None}
    joined = facts.join(dates, "DateId").join(states, "StateId").select("Date", "State", "TotalSamples", "Negative", "Positive")
    given = testing.where(F.col("state").isNotNull())
    assert joined.exceptAll(given).count() == 0 and given.exceptAll(joined).count() == 0


def test_a_load_that_broke_off_can_be_repeated(spark, tmp_path):
    testing, out = spark.createDataFrame([(dt.date(2020, 5, 1), "a", 1.0, 1.0, 1.0)], TESTING), str(tmp_path / "star")
    warehouse.add_year(spark, testing, 2019, out)
    # Facts whose load was never completed.
    spark.createDataFrame([(1, 1, 5.0, 5.0, 5.0, "broken")], warehouse.GROWING_SCHEMAS["factData"]).write.mode("append").parquet(f"{out}/factData")
    assert warehouse.add_year(spark, testing, 2020, out)
    assert [r.TotalSamples for r in warehouse.read_growing_star(spark, out)[2].collect()] == [1.0]


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, h))))


@pytest.mark.parametrize("spread", [0.00005, 0.3, 180.0])
def test_nearest_places_equal_comparing_all(spark, spread):
    """A dense spot, a town, and the whole Earth with its poles and the date line."""
    rng = random.Random(5)

    def spot():
        return (round(rng.uniform(-spread / 2, spread / 2), 5), round(rng.uniform(-spread, spread), 5))

    places = [(rng.choice("ab"), *spot(), n % 7) for n in range(300)] + [("c", 0.0, 0.0, n) for n in range(9)] + [("d", 0.0, 1.0, 1)] * 3
    asked = [(rng.choice("abcd"), *spot()) for _ in range(60)] + [("a", 89.9, 10.0), ("b", -37.0, 180.0), ("b", -37.0, -180.0), ("e", 0.0, 0.0)]
    schema = "kind string, latitude double, longitude double"
    out = nearest_places(spark.createDataFrame(asked, schema), spark.createDataFrame(places, schema + ", price int"), "kind", ["price"], 5)
    got = {}
    for r in out.orderBy("position").collect():
        got.setdefault((r.kind, r.latitude, r.longitude), []).append((r.metres, r.price))
    expected = {a: sorted((metres(a[1:], p[1:3]), p[3]) for p in set(places) if p[0] == a[0])[:5] for a in asked}
    assert got == {a: near for a, near in expected.items() if near}


def test_comparable_sales_of_odd_listings(spark):
    nan = float("nan")
    rows = [("h", "S", "1", 0.0, 0.0, None), ("h", "S", "1", 0.0, 0.0, None), ("h", "S", "2", 0.0, 0.0, nan), ("h", "S", "3", nan, 0.0, None),
            ("u", "S", "4", 0.0, 0.0, None), ("h", "T", "5", 0.0, 0.001, 9.0), ("h", "T", "5", 0.0, 0.001, 9.0), ("h", "T", "6", 0.0, -0.001, 8.0),
            ("h", "T", "7", None, 0.0, 7.0), ("H", "T", "8", 0.0, 0.0, 1.0)]
    listings = spark.createDataFrame(rows, "dwelling_type string, suburb string, address string, latitude double, longitude double, price double")
    out = sorted(tuple(r) for r in housing.comparable_sales(listings).collect())
    pair = [(1, "T", "6", 8.0, 111), (2, "T", "5", 9.0, 111)]
    assert out == sorted([("S", a, *p) for a in ("1", "1", "2") for p in pair])
