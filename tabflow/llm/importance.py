"""Importance resampling towards a target distribution, with shared lines looked at once.

A document is wanted if its words are more frequent in the target texts than in the
corpus.  Words and runs of words fall into hash buckets, and each bucket's gain compares
its frequency in both.  A document's weight is its mean gain; Gumbel noise drawn from its
id turns the highest weights into a sample.

No word reaches across a line break, so texts are cut into lines.  The features of equal
lines are listed once and counted as often as the line occurs; runs of words that cross a
line break are added per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.numbering import global_row_number
from tabflow.session import read_table, stored

BUCKETS = 10_000
#: Bytes of a UTF-8 text that belong to words: ASCII letters and digits, and all that is not ASCII.
_BLANKED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_BLANKED).split()


def _runs(words: list[bytes], longest: int) -> Iterator[bytes]:
    for length in range(1, longest + 1):
        for at in range(len(words) - length + 1):
            yield b" ".join(words[at : at + length])


def line_features(line: str, longest: int = 1) -> list[int]:
    """Buckets of all runs of 1 to ``longest`` words of one line."""
    return [zlib.crc32(run) % BUCKETS for run in _runs(words_of(line), longest)]


def crossing_features(text: str, longest: int) -> list[int]:
    """Buckets of the runs of up to ``longest`` words that reach over a line break."""
    if longest < 2 or "\n" not in text:
        return []
    lines = [words_of(line) for line in text.split("\n")]
    words = [w for line in lines for w in line]
    owner = [i for i, line in enumerate(lines) for _ in line]
    found = []
    for length in range(2, longest + 1):
        for at in range(len(words) - length + 1):
            if owner[at] != owner[at + length - 1]:
                found.append(zlib.crc32(b" ".join(words[at : at + length])) % BUCKETS)
    return found


def segment(docs: DataFrame, text: str = "text", longest: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(rows, lines)``, both stored.

    ``rows`` has every row of ``docs`` without its text, with ``_row``, a number of its own,
    ``_line_keys`` and ``_crossing``, the features across its line breaks.  ``lines`` has the
    ``_line_key`` of each distinct line, how often it occurs (``times``), its number of
    ``words`` and its ``features``.
    """

    @F.pandas_udf("words int, features array<int>")
    def listed(lines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"words": [len(words_of(x)) for x in lines], "features": [line_features(x, longest) for x in lines]})

    @F.pandas_udf("array<int>")
    def crossing(texts: pd.Series) -> pd.Series:
        return pd.Series([crossing_features(t or "", longest) for t in texts], dtype=object)

    parts = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    keys = F.transform(parts, lambda line: F.xxhash64(line)).alias("_line_keys")
    over = crossing(text) if longest > 1 else F.array().cast("array<int>")
    rows = docs.select(*[c for c in docs.columns if c != text], F.monotonically_increasing_id().alias("_row"), keys, over.alias("_crossing"))
    counted = docs.select(F.explode(parts).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    lines = counted.select(F.xxhash64("line").alias("_line_key"), "times", listed("line").alias("found")).select("_line_key", "times", "found.*")
    return stored(rows, "rows"), stored(lines, "lines")


def bucket_counts(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``bucket`` and ``n``: all features of the texts, those of a line once for every time it occurs."""
    inside = lines.select(F.explode("features").alias("bucket"), "times").groupBy("bucket").agg(F.sum("times").alias("n"))
    across = rows.select(F.explode("_crossing").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return inside.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    both = corpus.select("bucket", F.col("n").alias("s"), F.lit(0).cast("long").alias("t")).unionByName(
        target.select("bucket", F.lit(0).cast("long").alias("s"), F.col("n").alias("t"))
    )
    # One row for each bucket at most.
    found = both.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toPandas()
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    s[found["bucket"]], t[found["bucket"]] = found["s"], found["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(rows: DataFrame, lines: DataFrame, gains: np.ndarray) -> DataFrame:
    """``rows`` with ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features, rounded down."""

    @F.pandas_udf("long")
    def gain(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[f].sum()) if len(f) else 0 for f in features], dtype="int64")

    per_line = lines.select("_line_key", F.col("words").alias("n_words"), F.size("features").alias("n_features"), gain("features").alias("_gain"))
    places = rows.select("_row", F.explode("_line_keys").alias("_line_key"))
    names = ["n_words", "n_features", "_gain"]
    across = rows.select("_row", F.lit(0).alias("n_words"), F.size("_crossing").alias("n_features"), gain("_crossing").alias("_gain"))
    found = places.join(per_line, "_line_key").select("_row", *names).unionByName(across)
    sums = found.groupBy("_row").agg(*[F.sum(c).alias(c) for c in names])
    mean = F.when(F.col("n_features") == 0, 0).otherwise(F.expr("(_gain - pmod(_gain, n_features)) div n_features"))
    return rows.drop(*names, "weight", "_line_keys", "_crossing").join(sums, "_row").withColumn("weight", mean.cast("long")).drop("_gain")


def gumbel_noise(doc_id: Column, seed: str) -> Column:
    """1000 times a Gumbel-distributed number that depends on the seed and the id alone, rounded down; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: str = "2024") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, ties going to the smaller ``doc_id``.  ``rank`` counts them
    from 1 and is null for the others.  Null and empty texts have no features and a weight
    of 0.  Repeated rows are documents of their own.  Existing columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight", "score", "rank")
    rows, lines = segment(docs, longest=longest)
    gains = bucket_gains(bucket_counts(rows, lines), bucket_counts(*segment(target.select("text"), longest=longest)))
    scored = stored(weigh(rows, lines, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ordered = global_row_number(able.select((-F.col("score")).alias("order"), "doc_id", "_row"), ["order", "doc_id"], "rank")
    return scored.join(ordered.filter(F.col("rank") <= drawn).select("_row", "rank"), "_row", "left").drop("_row")


def run_importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and rank of every document in a sample that resembles the benchmark texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
