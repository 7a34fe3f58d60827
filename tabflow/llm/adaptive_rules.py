"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs misjudge sources that differ in style.  Here every (language, source) group
gets its own limits, read from mergeable KLL quantile sketches of its measures.  They are
blended with those of all sources of the language, which weigh more the fewer documents a
group has.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Words below which the mean word length varies by chance: its limits are wider for shorter texts.
MEAN_WORDS = 50

#: Measure -> the least spread it is taken to have, so that near-constant groups keep ordinary documents.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.1, "word_length": 0.5}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more in the same list."""

    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW_WORDS)]))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twice = _let(ordered, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        steps = _let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.get(p, i + 1) - x)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    A null or empty text has no words, so it fails the base rule.  Columns of these names
    that ``docs`` already has are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    measures = _let(
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    held = docs.withColumn("_measures", measures)
    held = held.withColumns({name: F.col("_measures")[name] for name in names}).drop("_measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return held.withColumn("base_failed", failed)


def _shares() -> dict[str, Column]:
    return {
        "symbol_share": F.col("n_symbols") / F.col("word_chars"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "word_length": F.col("word_chars") / F.col("n_words"),
    }


def _quantile(sketch: str, rank: float) -> Column:
    """A quantile of a sketch, null if it holds no value."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))


def limits(measured: DataFrame, spreads: float = 3.0, language_docs: int = 200, accuracy: int = 2000) -> DataFrame:
    """Lowest and highest accepted value of every measure for each ``lang`` and ``source``.

    The limits lie ``spreads`` interquartile ranges outside the quartiles of the documents
    that pass the base rule.  The language's quartiles weigh as much as ``language_docs``
    documents of the group.  ``accuracy`` is the sketches' k: quantile ranks are off by
    about 0.2% at 2000.
    """
    sketches = (
        measured.filter(~F.col("base_failed"))
        .select("lang", "source", *[v.cast("double").alias(k) for k, v in _shares().items()])
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(k, accuracy).alias(k) for k in MEASURES])
    )
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(k, accuracy).alias(f"all_{k}") for k in MEASURES])
    merged = merged.withColumnRenamed("lang", "all_lang")
    both = sketches.join(merged, sketches["lang"].eqNullSafe(merged["all_lang"]))
    bounds = []
    for name, least in MEASURES.items():
        own = F.col("n") / (F.col("n") + language_docs)
        low, high = (own * _quantile(name, q) + (1 - own) * _quantile(f"all_{name}", q) for q in (0.25, 0.75))
        spread = spreads * F.greatest(high - low, F.lit(least))
        bounds.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(f"{name}_limits"))
    return both.select(F.col("lang").alias("limits_lang"), F.col("source").alias("limits_source"), *bounds)


def judge(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: the base rule passed and every measure inside its group's limits."""
    inside = F.lit(True)
    for name, value in _shares().items():
        low, high = F.col(f"{name}_limits.low"), F.col(f"{name}_limits.high")
        wider = F.greatest(F.lit(1.0), F.sqrt(MEAN_WORDS / F.col("n_words"))) if name == "word_length" else F.lit(1.0)
        inside &= F.coalesce(F.abs(value - (low + high) / 2) <= wider * (high - low) / 2, F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("limits_lang")) & F.col("source").eqNullSafe(F.col("limits_source"))
    joined = measured.join(bounds, same, "left")
    verdict = F.when(F.col("base_failed"), False).otherwise(inside)
    return joined.withColumn("kept", verdict).drop(*bounds.columns)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    measured = checkpointed(measure(docs).drop("text", "n_chars"))
    return judge(measured, limits(measured)).drop("lang", "source")
