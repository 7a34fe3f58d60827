"""Stream transforms.  Each takes and returns DataFrames and works on batch input too,
which is how the tests check a stream's result against the same function on a table.

State: word counts, type counts, news counts and alert counts keep one row per key for
ever (complete mode re-emits all of them).  The unbounded price/news join keeps every
row of both sides for ever; the interval join and the event-time windows drop state
once the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.cleaning import decimal_value, number_value, split_words, whole_value
from tabflow.session import checkpointed

# The static word-type lookup: words of type 'group_a', then words of type 'group_b'.
WORD_TYPES = [
    ("ta", "group_a"),
    ("mo", "group_a"),
    ("ri", "group_a"),
    ("le", "group_b"),
    ("ka", "group_b"),
    ("et", "group_b"),
]


def word_type_lookup_table(spark: SparkSession, rows=WORD_TYPES) -> DataFrame:
    return spark.createDataFrame(rows, "word string, type string")


# ---------------------------------------------------------------- words


def tokens(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per token: text split at every single space, empty tokens kept."""
    return lines.select(F.explode(split_words(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Running count per distinct token.  Partial counts are combined per task before
    the shuffle, so a word holding a tenth of all tokens costs one row per task."""
    return tokens(lines, text_col).groupBy("word").count()


def word_pair_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Running count of each pair of words that follow each other in a line.

    Words are the non-empty pieces between spaces; a line with fewer than two has no pair.
    """
    words = F.filter(split_words(text_col), lambda w: w != "").alias("words")
    following = F.transform(F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda w, i: F.struct(F.get("words", i).alias("first_word"), w.alias("second_word")))
    pairs = lines.select(words).select(F.explode(following).alias("pair"))
    return pairs.groupBy("pair.first_word", "pair.second_word").count()


def word_types(lines: DataFrame, lookup: DataFrame, text_col: str = "value") -> DataFrame:
    """Each token with the type of every lookup row of the same word; NULL type when none.

    A stateless stream-static left join: the lookup is small and read once.
    """
    return tokens(lines, text_col).join(lookup.select("word", "type"), "word", "left")


def word_type_count(lines: DataFrame, lookup: DataFrame, text_col: str = "value") -> DataFrame:
    """Running count of (token, lookup row) matches per type, unknown tokens under NULL."""
    return word_types(lines, lookup, text_col).groupBy("type").count()


def top_words(lines: DataFrame, k: int = 20, text_col: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens with their counts (batch).

    Counts are exact (partial aggregation per task, then one row per distinct token),
    and the top-k keeps at most k rows per partition before the final merge.
    """
    counts = word_count(lines, text_col)
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


# ---------------------------------------------------------------- sensor alerts


# Precision and scale at which exact temperatures are compared.
COMPARED = (38, 18)


def device_limits(limits: DataFrame, exact: bool = False) -> DataFrame:
    """The limit table with each limit as its whole-degree value (or exact decimal)."""
    value = decimal_value("max_temp", *COMPARED) if exact else whole_value("max_temp")
    return limits.select("device_id", value.alias("max_temp"))


def temperature_alerts(readings: DataFrame, limits: DataFrame, exact: bool = False, busy: DataFrame | None = None) -> DataFrame:
    """Readings whose temperature is strictly above a limit of the same device.

    By default both sides are whole degrees (text truncated toward zero, so 30.9 does
    not exceed 30); with ``exact`` they are compared as exact
    decimals and returned as decimal(18,3).  Each reading pairs with every
    limit row of its device; readings of devices without a limit never alert.  The join
    to the static limit table is stateless.  ``busy`` names devices to split over several
    tasks (see :func:`busy_keys`), for limit tables too large to broadcast.
    """
    value = decimal_value("temperature", *COMPARED) if exact else whole_value("temperature")
    typed = readings.select("device_id", value.alias("temperature"), "timestamp")
    lim = device_limits(limits, exact).where(F.col("max_temp").isNotNull())
    typed, lim, extra = _spread_hot_keys(typed.where(F.col("temperature").isNotNull()), lim, "device_id", 1, busy)
    joined = typed.join(lim, ["device_id"] + extra, "inner")
    told = "decimal(18,3)" if exact else "bigint"
    return joined.where(F.col("temperature") > F.col("max_temp")).select(
        "device_id", F.col("temperature").cast(told).alias("temperature"), "timestamp", F.col("max_temp").cast(told).alias("max_temp")
    )


def alert_counts_by_device(alerts: DataFrame) -> DataFrame:
    """Running number of alerts per device."""
    return alerts.groupBy("device_id").agg(F.count(F.lit(1)).alias("alerts"))


# ---------------------------------------------------------------- prices and news


def price_value(c: str = "price") -> Column:
    """Price text as a number: thousands commas and blanks removed, exponent allowed."""
    return number_value(c)


def busy_keys(rows: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """The keys that hold more than ``1 / parts`` of ``rows``, with ``splits``: their share in such parts, rounded up.

    There are fewer than ``parts`` of them, however large the table is.
    """
    counts = checkpointed(rows.where(F.col(key).isNotNull()).groupBy(key).count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    splits = F.ceil(F.col("count") * parts / total).cast("long").alias("splits")
    return counts.select(key, splits).where("splits > 1")


def _spread_hot_keys(
    many: DataFrame, few: DataFrame, key: str, salts: int, busy: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt a join on ``key`` so that one hot key's state and work spread over several partitions.

    Each row of ``many`` takes one salt from a hash of its values; each row of ``few`` is
    repeated once per salt.  A pair with the same key then meets under exactly one salt, so
    the output is unchanged.  With ``busy`` only the keys in it are split, each by its own
    number of splits; otherwise every key is split ``salts`` ways.  Adaptive skew handling
    does not apply to streams.  The few keys of ``busy`` become part of the query, which
    saves every micro-batch two joins.
    """
    if salts <= 1 and busy is None:
        return many, few, []
    salt, splits = "__tabflow_salt", F.lit(salts).cast("long")
    columns = many.columns
    if busy is not None:
        held = [F.lit(v) for r in busy.select(key, "splits").orderBy(key).collect() for v in r]
        one = F.lit(1).cast("long")
        splits = F.coalesce(F.try_element_at(F.create_map(*held), F.col(key)).cast("long"), one) if held else one
    many = many.withColumn(salt, F.pmod(F.xxhash64(*columns), splits))
    few = few.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), splits - 1)))
    return many, few, [salt]


def price_news_join(prices: DataFrame, news: DataFrame, salts: int = 8, busy: DataFrame | None = None) -> DataFrame:
    """Every price paired with every news item of exactly the same ticker, no time bound.

    Both sides are kept in state for ever, so this suits bounded replays; use
    :func:`news_price_interval_join` for a feed that runs indefinitely.  Hot tickers are
    spread: all tickers ``salts`` ways, or those in ``busy`` (see :func:`busy_keys`) by their share.
    """
    p, n, extra = _spread_hot_keys(prices, news, "ticker", salts, busy)
    return p.join(n, ["ticker"] + extra, "inner").select(
        "ticker", "price", "price_time", "news", "date_of_news"
    )


def news_price_interval_join(
    prices: DataFrame,
    news: DataFrame,
    within: str = "1 hour",
    delay: str = "1 minute",
    salts: int = 8,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Each news item with the same ticker's prices from its time to ``within`` after it.

    Both inputs get a ``delay`` watermark, and the time bound lets Spark drop state the
    watermark has passed.  The query's watermark is the slower input's, so a feed that
    goes quiet holds state back.  Both ends are inclusive; NULL tickers or times never
    match.  ``salts`` and ``busy`` spread hot tickers as in :func:`price_news_join`.
    """
    p, n, extra = _spread_hot_keys(
        prices.withWatermark("price_time", delay), news.withWatermark("date_of_news", delay), "ticker", salts, busy
    )
    p, n = p.alias("p"), n.alias("n")
    cond = (
        (F.col("p.ticker") == F.col("n.ticker"))
        & (F.col("p.price_time") >= F.col("n.date_of_news"))
        & (F.col("p.price_time") <= F.col("n.date_of_news") + F.expr(f"INTERVAL {within}"))
    )
    for c in extra:
        cond = cond & (F.col(f"p.{c}") == F.col(f"n.{c}"))
    return p.join(n, cond, "inner").select(
        F.col("p.ticker").alias("ticker"), "p.price", "p.price_time", "n.news", "n.date_of_news"
    )


def windowed_price_average(
    prices: DataFrame,
    size: str = "10 minutes",
    slide: str | None = "5 minutes",
    delay: str = "1 minute",
    by_ticker: bool = False,
) -> DataFrame:
    """Mean price per event-time window (and ticker), emitted once the window closes.

    Windows are ``[s, s + size)`` with ``s`` a multiple of ``slide`` since the epoch
    (tumbling when ``slide`` is None).  Rows without a time fall in no window; windows
    are held until the ``delay`` watermark passes their end.
    """
    timed = prices.where(F.col("price_time").isNotNull()).withWatermark("price_time", delay)
    win = F.window("price_time", size, slide) if slide else F.window("price_time", size)
    keys = [win.alias("w")] + (["ticker"] if by_ticker else [])
    agg = timed.groupBy(*keys).agg(F.avg(price_value("price")).alias("avg_price"))
    cols = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    return agg.select(*cols, *(["ticker"] if by_ticker else []), "avg_price")


def distinct_tickers_per_window(
    prices: DataFrame, size: str = "10 minutes", method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Ticks and the number of distinct tickers (exact text) per tumbling window.

    ``method="exact"`` counts distinct (window, ticker) pairs first, with repeats
    collapsed in each task before the shuffle, then pairs per window; a window with a
    few dozen tickers is exact rather than off by a sketch collision.  ``method="sketch"``
    uses HyperLogLog++ with relative standard deviation ``rsd``.
    """
    timed = prices.where(F.col("price_time").isNotNull()).withColumn("w", F.window("price_time", size))
    if method == "sketch":
        agg = timed.groupBy("w").agg(
            F.count(F.lit(1)).alias("ticks"),
            F.approx_count_distinct("ticker", rsd).cast("double").alias("distinct_tickers"),
        )
    else:
        pairs = timed.groupBy("w", "ticker").agg(F.count(F.lit(1)).alias("n"))
        agg = pairs.groupBy("w").agg(
            F.sum("n").cast("bigint").alias("ticks"),
            F.count("ticker").cast("double").alias("distinct_tickers"),
        )
    return agg.select(F.col("w.start").alias("window_start"), "ticks", "distinct_tickers")


def news_count_by_ticker(news: DataFrame) -> DataFrame:
    """Running number of news items per ticker text (NULL is one group)."""
    return news.groupBy("ticker").count()


# ---------------------------------------------------------------- topics


def decode_payload(records: DataFrame) -> DataFrame:
    """Topic records with ``value_string``, the payload decoded as UTF-8 text."""
    return records.withColumn("value_string", F.col("value").cast("string"))
