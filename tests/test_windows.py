"""Moving averages against a plain computation."""

from tabflow.operators.windows import moving_average


def test_average_over_the_last_rows_with_nulls_and_ties(spark):
    rows = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, None), ("a", 2, 5.0), ("a", 3, 9.0), ("b", 1, 4.0)], "symbol string, day int, close double"
    )
    got = moving_average(rows, "close", "day", ["symbol"], rows=2, tie_breakers=["close"]).collect()
    assert sorted((r.symbol, r.day, r.close or 0, r.avg) for r in got) == [
        ("a", 1, 1.0, 1.0), ("a", 2, 0, 1.0), ("a", 2, 5.0, 5.0), ("a", 3, 9.0, 7.0), ("b", 1, 4.0, 4.0)]
