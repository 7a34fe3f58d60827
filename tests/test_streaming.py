"""Stream jobs run for real over files dropped into a folder, one run per drop, each run
resuming from the checkpoint of the previous one.  The feed files are made up for the
tests, including deliberately malformed readings and prices."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabflow.plans import sales
from tabflow.session import read_table, sized_session
from tabflow.streaming import ingest, jobs, lateness, runs
from tabflow.streaming.runner import run_available
from tabflow.streaming.sources import (
    CSV_NULL,
    PRICE_SCHEMA,
    READING_SCHEMA,
    csv_stream,
    json_stream,
    NEWS_SCHEMA,
    table_stream,
    text_stream,
)

UTC = dt.timezone.utc


def drop_csv(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(CSV_NULL if v is None else (v or '""') for v in r) + "\n")


def ts(h, m, s=0):
    return f"2024-03-01T{h:02d}:{m:02d}:{s:02d}.000000Z"


def when(h, m, s=0):
    return dt.datetime(2024, 3, 1, h, m, s)


def test_threshold_alerts_compare_whole_degrees(spark, tmp_path):
    src = str(tmp_path / "in")
    drop_csv(src, "a.csv", ["device_id", "temperature", "timestamp"],
             [("d1", "30", ts(10, 0)), ("d1", "30.9", ts(10, 1)), ("d1", "31.2", ts(10, 2)),
              ("d1", "n/a", ts(10, 3)), ("d2", "99", ts(10, 4))])
    limits = spark.createDataFrame([("d1", "30")], "device_id string, max_temp string")
    query = jobs.temperature_alerts(csv_stream(spark, src, READING_SCHEMA), limits)
    run_available(query, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert got == [("d1", 31, when(10, 2), 30)]
    exact = jobs.temperature_alerts(csv_stream(spark, src, READING_SCHEMA), limits, exact=True)
    run_available(exact, str(tmp_path / "out2"), str(tmp_path / "cp2"))
    assert sorted(float(r.temperature) for r in spark.read.parquet(str(tmp_path / "out2")).collect()) == [30.9, 31.2]


def test_interval_join_bounds_are_inclusive(spark, tmp_path):
    news_dir, price_dir = str(tmp_path / "news"), str(tmp_path / "prices")
    os.makedirs(news_dir)
    with open(os.path.join(news_dir, "n.json"), "w") as f:
        f.write('{"ticker": "K", "news": "n1", "date_of_news": "%s"}\n' % ts(10, 0))
    drop_csv(price_dir, "p.csv", ["ticker", "price", "price_time"],
             [("K", "1", ts(9, 59, 59)), ("K", "2", ts(10, 0)), ("K", "3", ts(11, 0)), ("K", "4", ts(11, 0, 1)),
              ("k", "5", ts(10, 30))])
    query = jobs.news_price_interval_join(csv_stream(spark, price_dir, PRICE_SCHEMA),
                                          json_stream(spark, news_dir, NEWS_SCHEMA))
    run_available(query, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = sorted(r.price for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == ["2", "3"]


def test_sliding_windows_close_behind_the_watermark(spark, tmp_path):
    src = str(tmp_path / "in")
    header = ["ticker", "price", "price_time"]
    drop_csv(src, "1.csv", header, [("K", "10", ts(10, 2)), ("K", "20", ts(10, 7))])
    query = jobs.windowed_price_average(csv_stream(spark, src, PRICE_SCHEMA))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(query, out, cp)
    drop_csv(src, "2.csv", header, [("K", "\"1,000\"", ts(12, 0))])
    run_available(query, out, cp)
    got = sorted((r.window_start, r.avg_price) for r in spark.read.parquet(out).collect())
    assert got == [(when(9, 55), 10.0), (when(10, 0), 15.0), (when(10, 5), 20.0)]


def test_late_rows_are_counted(spark, tmp_path):
    src = str(tmp_path / "in")
    header = ["ticker", "price", "price_time"]
    os.makedirs(src)
    stream = csv_stream(spark, src, PRICE_SCHEMA)
    counts = lateness.watermarked_times(stream, "price_time")
    dropped = 0
    for i, t in enumerate([ts(12, 0), ts(13, 0), ts(11, 0), ts(12, 59, 30)]):
        drop_csv(src, f"{i}.csv", header, [("K", "1", t)])
        dropped += run_available(counts, str(tmp_path / "out"), str(tmp_path / "cp")).rows_dropped_by_watermark
    assert dropped == 1


def test_word_count_resumes_without_double_counting(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = jobs.word_count(text_stream(spark, src))
    with open(os.path.join(src, "1.txt"), "w") as f:
        f.write("a  b\n\na\n")
    run_available(query, out, cp, "complete")
    with open(os.path.join(src, "2.txt"), "w") as f:
        f.write("b\n")
    run_available(query, out, cp, "complete")
    run_available(query, out, cp, "complete")
    got = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"a": 2, "": 2, "b": 2}


def test_word_types_count_unknown_words_under_null(spark):
    lines = spark.createDataFrame([("ta Ta le x",)], "value string")
    lookup = jobs.word_type_lookup_table(spark, jobs.WORD_TYPES + [("le", "group_c")])
    got = {r.type: r["count"] for r in jobs.word_type_count(lines, lookup).collect()}
    assert got == {"group_a": 1, "group_b": 1, "group_c": 1, None: 2}


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    src, table, cp = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp")
    header = ["ticker", "price", "price_time"]
    drop_csv(src, "1.csv", header, [("K", " 12.5 ", ts(1, 0)), ("K", "", ts(1, 0)), ("K", None, None)])
    ingest.land_prices(spark, src, table, cp)
    ingest.land_prices(spark, src, table, cp)
    drop_csv(src, "2.csv", header, [("K", "\"1,000.5\"", ts(2, 0)), ("K", "\"1,000.5\"", ts(2, 0))])
    ingest.land_prices(spark, src, table, cp)
    got = sorted((r.price is None, r.price or "", r.price_time or when(0, 0)) for r in spark.read.parquet(table).collect())
    assert got == [(False, "", when(1, 0)), (False, " 12.5 ", when(1, 0)), (False, "1,000.5", when(2, 0)),
                   (False, "1,000.5", when(2, 0)), (True, "", when(0, 0))]


def test_stream_equals_batch(spark, sf001):
    streamed = runs.run_stream_news_count_by_ticker(spark, sf001)
    batch = jobs.news_count_by_ticker(read_table(spark, sf001, "news_feed"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_top_words_are_exact(spark, sf001):
    top = runs.run_word_count_top_approx(spark, sf001).collect()
    counts = jobs.word_count(read_table(spark, sf001, "text_lines"))
    exact = {r.word: r["count"] for r in counts.collect()}
    assert len(top) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(exact[r.word] == r["count"] and r["count"] >= twentieth for r in top)


def test_table_stream_reads_only_its_table(spark, sf001):
    s = table_stream(spark, sf001, "sale_records")
    assert s.isStreaming and s.columns == sales.sales_table(spark, sf001).columns


def test_salting_keeps_join_results(spark, sf001):
    prices = read_table(spark, sf001, "price_ticks")
    news = read_table(spark, sf001, "news_feed")
    for join in (jobs.price_news_join, jobs.news_price_interval_join):
        plain, salted = join(prices, news, salts=1), join(prices, news, salts=5)
        assert plain.count() == salted.count()
        assert plain.exceptAll(salted).count() == 0


def test_windows_do_not_depend_on_the_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F

    def starts(session):
        prices = read_table(session, sf001, "price_ticks")
        out = jobs.windowed_price_average(prices, slide=None)
        return sorted(r[0] for r in out.select(F.unix_micros("window_start")).collect())

    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert starts(spark) == starts(other)
    assert all(s % 600_000_000 == 0 for s in starts(other))


def test_interval_join_keeps_state_across_restarts_and_drops_late_prices(spark, tmp_path):
    news_dir, price_dir = str(tmp_path / "news"), str(tmp_path / "prices")
    os.makedirs(news_dir)
    os.makedirs(price_dir)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = jobs.news_price_interval_join(csv_stream(spark, price_dir, PRICE_SCHEMA),
                                          json_stream(spark, news_dir, NEWS_SCHEMA))
    header = ["ticker", "price", "price_time"]
    with open(os.path.join(news_dir, "n.json"), "w") as f:
        f.write('{"ticker": "K", "news": "n1", "date_of_news": "%s"}\n' % ts(10, 0))
    run_available(query, out, cp)
    drop_csv(price_dir, "1.csv", header, [("K", "1", ts(10, 30))])
    run_available(query, out, cp)
    # The query's watermark is the slower input's, so both feeds move on to 13:00.
    drop_csv(price_dir, "2.csv", header, [("K", "2", ts(13, 0))])
    with open(os.path.join(news_dir, "m.json"), "w") as f:
        f.write('{"ticker": "Z", "news": "n2", "date_of_news": "%s"}\n' % ts(13, 0))
    run_available(query, out, cp)
    run_available(query, out, cp)
    drop_csv(price_dir, "3.csv", header, [("K", "3", ts(10, 45))])
    result = run_available(query, out, cp)
    assert sorted(r.price for r in spark.read.parquet(out).collect()) == ["1"]
    assert result.rows_dropped_by_watermark >= 1


def test_csv_feed_with_line_breaks_in_values(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # A made-up price file whose quoted ticker spans two lines.
    (src / "1.csv").write_text('ticker,price,price_time\n"K\nX",1,2024-03-01T10:00:00.000000Z\n')
    query = csv_stream(spark, str(src), PRICE_SCHEMA, multi_line=True)
    run_available(query, str(tmp_path / "out"), str(tmp_path / "cp"))
    assert [r.ticker for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["K\nX"]


def test_update_mode_changelog_gives_the_same_counts(spark, tmp_path):
    from tabflow.streaming.runner import latest_rows

    src = str(tmp_path / "in")
    os.makedirs(src)
    query = jobs.word_count(text_stream(spark, src))
    for i, text in enumerate(["a  b\n\na\n", "b c\n", "a\n"]):
        with open(os.path.join(src, f"{i}.txt"), "w") as f:
            f.write(text)
        run_available(query, str(tmp_path / "full"), str(tmp_path / "cp_full"), "complete")
        run_available(query, str(tmp_path / "log"), str(tmp_path / "cp_log"), "update")
    full = {r.word: r["count"] for r in spark.read.parquet(str(tmp_path / "full")).collect()}
    changed = {r.word: r["count"] for r in latest_rows(spark, str(tmp_path / "log"), ["word"]).collect()}
    assert full == changed == {"a": 3, "": 2, "b": 2, "c": 1}


STORED_STREAMS = [
    "stream_word_count", "stream_word_type_count", "stream_word_type_lookup", "stream_temperature_alerts",
    "stream_temperature_alerts_decimal", "stream_alert_counts_by_device", "stream_price_news_join",
    "stream_news_price_interval_join", "stream_sliding_price_average", "stream_sliding_price_average_by_ticker",
    "stream_tumbling_price_average", "stream_news_count_by_ticker",
]


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The stream tables of the smallest set, each as one file and as a folder of three files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("text_lines", "sensor_readings", "device_limits", "price_ticks", "news_feed"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return source, folder


@pytest.mark.parametrize("name", STORED_STREAMS)
def test_streams_give_the_same_rows_from_one_file_and_from_three(spark, split_tables, name):
    whole, split = (getattr(runs, f"run_{name}")(spark, folder) for folder in split_tables)
    approx = [F.round(c, 6).alias(c) if t == "double" else c for c, t in whole.dtypes]
    whole, split = whole.select(*approx), split.select(*approx)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0


def test_decimal_alerts_compare_exact_values(spark):
    readings = spark.createDataFrame([("d", "30.0004", None), ("d", "30", None)], "device_id string, temperature string, timestamp timestamp")
    limits = spark.createDataFrame([("d", "30")], "device_id string, max_temp string")
    assert jobs.temperature_alerts(readings, limits, exact=True).count() == 1


def test_every_late_row_is_counted(spark, tmp_path):
    """Three late rows with one time are three, across a restart of the stream."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    late = []
    for times in (["2024-03-01 12:00:00"], ["2024-03-01 12:00:30"] + ["2024-03-01 10:00:00"] * 3):
        spark.createDataFrame([(t,) for t in times], "at string").selectExpr("timestamp(at) AS at").write.mode("append").parquet(source)
        stream = spark.readStream.schema("at timestamp").parquet(source)
        late += [r.late_rows_dropped for r in lateness.late_rows_report(spark, {"s": (stream, "at")}, out).collect()]
    assert late == [0, 3]


def test_running_jobs_resume_without_loss_or_repeats(spark, tmp_path):
    """Each job stops, gets another file, starts again and ends with the result of a single run."""
    texts = [["a b"], ["b c", "a"]]
    readings = [[("d", "40", "2024-03-01 10:00:00")], [("d", "41", "2024-03-01 10:01:00"), ("e", "50", "2024-03-01 10:02:00")]]
    prices = [[("T", "1.5", "2024-03-01 10:00:00")], [("T", "2.5", "2024-03-01 10:01:00")]]
    news = [[("T", "n1", "2024-03-01 10:00:00")], [("T", "n2", "2024-03-01 10:03:00")]]
    limits = spark.createDataFrame([("d", "30"), ("e", "30")], "device_id string, max_temp string")
    columns = {"text": "value string", "readings": "device_id string, temperature string, timestamp string",
               "prices": "ticker string, price string, price_time string", "news": "ticker string, news string, date_of_news string"}

    def stream(name):
        return spark.readStream.schema(columns[name]).parquet(str(tmp_path / name))

    built = {
        "alerts": ("append", lambda: jobs.temperature_alerts(stream("readings"), limits), 3),
        "alert_counts": ("complete", lambda: jobs.alert_counts_by_device(jobs.temperature_alerts(stream("readings"), limits)), 2),
        "pairs": ("append", lambda: jobs.price_news_join(stream("prices"), stream("news")), 4),
        "news_counts": ("complete", lambda: jobs.news_count_by_ticker(stream("news")), 1),
        "word_types": ("complete", lambda: jobs.word_type_count(stream("text"), jobs.word_type_lookup_table(spark)), None),
    }
    for k in range(2):
        for name, rows in (("text", [(t,) for t in texts[k]]), ("readings", readings[k]), ("prices", prices[k]), ("news", news[k])):
            spark.createDataFrame(rows, columns[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        for name, (mode, build, _) in built.items():
            run_available(build(), str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-state"), mode)
    for name, (mode, build, n) in built.items():
        got = spark.read.parquet(str(tmp_path / f"{name}-out"))
        run_available(build(), str(tmp_path / f"{name}-once"), str(tmp_path / f"{name}-fresh"), mode)
        once = spark.read.parquet(str(tmp_path / f"{name}-once"))
        assert got.exceptAll(once).count() == 0 and once.exceptAll(got).count() == 0
        assert n is None or got.count() == n


def test_word_pairs_of_followed_text_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = jobs.word_pair_count(text_stream(spark, str(src)))
    for k, text in enumerate(["a b  a b\n\none\n", "a b\n b A\tc \n"]):
        (src / f"{k}.txt").write_text(text)
        run_available(query, out, cp, "complete")
        run_available(query, out, cp, "complete")
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert got == {("a", "b", 3), ("b", "a", 1), ("b", "A\tc", 1)}


def test_only_busy_keys_are_split(spark, sf001):
    prices, news = read_table(spark, sf001, "price_ticks"), read_table(spark, sf001, "news_feed")
    busy = jobs.busy_keys(prices, "ticker", 20)
    splits = {r.ticker: r.splits for r in busy.collect()}
    assert splits.get("KVX", 0) >= 2 and len(splits) < 20
    for join in (jobs.price_news_join, jobs.news_price_interval_join):
        plain, split = join(prices, news, salts=1), join(prices, news, busy=busy)
        assert plain.count() == split.count() and plain.exceptAll(split).count() == 0


def test_a_sized_session_keeps_the_other_settings(spark):
    caller = spark.newSession()
    caller.conf.set("spark.sql.shuffle.partitions", "50")
    caller.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for rows, wanted in ((0, "1"), (21, "3"), (9000, "50")):
        sized = sized_session(caller, rows, 10)
        assert sized.conf.get("spark.sql.shuffle.partitions") == wanted
        assert sized.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert caller.conf.get("spark.sql.shuffle.partitions") == "50"
