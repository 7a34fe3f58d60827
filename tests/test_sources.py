import datetime as dt

import pytest

from tabflow.sources import files
from tabflow.streaming.sources import topic_stream


def test_csv_round_trip_turns_empty_text_into_null(spark, tmp_path):
    df = spark.createDataFrame([("", 1, dt.date(2020, 1, 2)), (None, 2, None)], "s string, i int, d date")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    inferred = files.read_csv(spark, path)
    assert dict(inferred.dtypes) == {"s": "string", "i": "int", "d": "date"}
    assert sorted((r.s, r.i) for r in inferred.collect()) == [(None, 1), (None, 2)]
    declared = files.read_csv(spark, path, "s string, i long, d date")
    assert dict(declared.dtypes)["i"] == "bigint"
    text = files.read_csv_text(spark, path)
    assert set(dict(text.dtypes).values()) == {"string"}


def test_partitioned_csv_replaces_old_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame([(2020, 1, "a"), (2021, 2, "b")], "year int, month int, v string")
    files.write_csv(df, path, header=False, partition_by=["year", "month"])
    files.write_csv(df.where("year = 2021"), path, header=False, partition_by=["year", "month"])
    back = spark.read.csv(path)
    assert [(r.year, r.month) for r in back.collect()] == [(2021, 2)]


def test_parquet_and_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "i int, s string")
    files.write_parquet(df, str(tmp_path / "pq"))
    assert files.read_parquet(spark, str(tmp_path / "pq")).collect() == df.collect()
    (tmp_path / "t.txt").write_text("one\ntwo\n")
    assert [r.value for r in files.read_text(spark, str(tmp_path / "t.txt")).collect()] == ["one", "two"]


def test_topic_stream_needs_the_connector(spark):
    # Without the Kafka connector on the classpath the source cannot be found.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic_stream(spark, "localhost:9092", "news")
