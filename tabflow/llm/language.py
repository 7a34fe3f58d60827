"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside each task and adds the counts up in Spark.
The model is one matrix of log probabilities with a fixed number of rows, so its size
depends only on the number of languages.  Scoring looks up the rows of the n-grams that a
text has and sums them per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.workers import frees_memory
from tabflow.session import read_table

BUCKETS = 1 << 14
ORDERS = 3
#: Characters handled at once; longer texts go through in pieces.
PIECE = 1 << 17
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]``: log probabilities, with a last row of zeros for no n-gram."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(texts: Iterable[str]) -> Iterator[tuple[list[int], str]]:
    """Texts joined by line breaks up to a bounded length: (start of each text's part, joined), one entry per part."""
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            if size + PIECE > 2 * PIECE:
                yield owners, "\n".join(parts)
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(text[at : at + PIECE])
            size += len(parts[-1])
    if parts:
        yield owners, "\n".join(parts)


def _buckets(joined: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams ending at each character, one row per order, and where parts begin.

    Signs, digits and white space count as one blank.  N-grams without a letter at their
    end, or that cross a part's start, get the bucket behind the last.
    """
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.flatnonzero(codes == 10) + 1])
    known = letters[np.minimum(codes, 0x10FFFF)]
    value = np.where(known, codes, 32).astype(np.uint32)
    rows = np.full((ORDERS, len(codes)), BUCKETS, np.int32)
    mixed = np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        mixed[order:] = mixed[order:] * np.uint32(0x01000193) + value[: len(value) - order] * np.uint32(0x9E3779B1) + np.uint32(order)
        hashed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(18)
        rows[order] = np.where(known, hashed, BUCKETS)
        for step in range(order):
            rows[order, np.minimum(starts + step, len(codes) - 1)] = BUCKETS
    return rows, starts


def _lowered(texts: pd.Series) -> Iterator[str]:
    # Every line break inside a text becomes a blank, as line breaks part the texts here.
    return (t.lower().replace("\n", " ") if t else "" for t in texts)


def count_ngrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``bucket`` and ``n``: n-gram counts of all labelled texts; ``bucket`` -1 counts documents."""

    @frees_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = _letters(), {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                counts = totals.setdefault(name, np.zeros(BUCKETS + 2, np.int64))
                counts[-1] += len(texts)
                for _, joined in _pieces(_lowered(texts)):
                    counts[: BUCKETS + 1] += np.bincount(_buckets(joined, letters)[0].ravel(), minlength=BUCKETS + 1)
        for name, counts in totals.items():
            counts[BUCKETS] = 0
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bucket": np.where(found > BUCKETS, -1, found), "n": counts[found]})

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = labelled.mapInPandas(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_languages: int = 500) -> LanguageModel:
    """Fit the model on every row that has a text and a language.

    The driver gets one count per language and bucket.  ``max_languages`` keeps that
    small: more languages raise an error, as the column then hardly holds languages.
    """
    counted = count_ngrams(docs, text, lang)
    rows = counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"column {lang} holds more than {max_languages} languages")
    rows = sorted(rows, key=lambda r: r["lang"])
    counts = np.zeros((BUCKETS + 1, len(rows)))
    docs_per = np.zeros(len(rows))
    for k, row in enumerate(rows):
        pairs = np.array([(c["bucket"], c["n"]) for c in row["counts"]], np.int64)
        docs_per[k] = pairs[pairs[:, 0] < 0, 1].sum()
        pairs = pairs[pairs[:, 0] >= 0]
        counts[pairs[:, 0], k] = pairs[:, 1]
    smoothed = counts[:BUCKETS] + 0.5
    weights = np.zeros((BUCKETS + 1, len(rows)), np.float32)
    weights[:BUCKETS] = np.log(smoothed / smoothed.sum(axis=0))
    return LanguageModel([r["lang"] for r in rows], np.log(docs_per / docs_per.sum()) if rows else docs_per, weights)


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text: the likeliest language and its probability.

    A text that is null, empty or without any letter gets ``und`` and 0, as does every
    text if nothing was there to learn from.  Equal probabilities go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    @frees_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, letters = shared.value, _letters()
        columns = np.ascontiguousarray(model.weights.T)
        for texts in batches:
            sums = np.tile(model.priors, (len(texts), 1))
            seen = np.zeros(len(texts), np.int64)
            for owners, joined in _pieces(_lowered(texts)):
                rows, starts = _buckets(joined, letters)
                for k, weights in enumerate(columns):
                    for order in rows:
                        np.add.at(sums[:, k], owners, np.add.reduceat(weights[order], starts, dtype=np.float64))
                np.add.at(seen, owners, np.add.reduceat(rows[0] < BUCKETS, starts, dtype=np.int64))
            if not model.languages:
                yield pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
                continue
            best = sums.argmax(axis=1)
            chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names = np.array(model.languages, object)[best]
            yield pd.DataFrame({"lang": np.where(seen > 0, names, UNKNOWN), "score": np.where(seen > 0, chance, 0.0)})

    return score(text)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.filter(F.coalesce(~held_out, F.lit(True))))
    told = docs.select("doc_id", held_out.alias("held_out"), predict(spark, model, F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
