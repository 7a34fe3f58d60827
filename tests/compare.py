"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets: both sides are normalised (decimals and integers to
float, timestamps to naive UTC, NaN to None) and sorted on every column.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sale_records", "product_meta", "retail_orders", "state_testing", "equity_quotes",
    "coin_quotes", "text_lines", "news_feed", "price_ticks", "sensor_readings",
    "device_limits", "house_listings", "news_drops", "price_drops",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


#: DuckDB type -> Spark type, for types that must agree exactly.
SAME_TYPES = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date", "BOOLEAN": "boolean"}


def connection(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = connection(base).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), repr(x) if isinstance(x, tuple) else (x if x is not None else 0))
        for x in row
    )


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width differs"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re_}"
            else:
                assert x == y, f"row {i}: {ra} != {re_}"


def assert_matches_sql(df, sql: str, base: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(base, sql)
    got_cols, actual = spark_rows(df)
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], f"{got_cols} != {cols}"
    types = connection(base).execute(f"DESCRIBE {sql}").fetchall()
    for (name, told, *_), (_, got) in zip(types, df.dtypes):
        assert got == SAME_TYPES.get(told, got), f"{name} is {got}, not {told}"
    assert_same_rows(actual, expected, rel)
