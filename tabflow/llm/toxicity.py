"""Toxic passages by maximum-scoring segments of word log-odds.

Every word has a score: the log of how much likelier it is in toxic documents, under a
Dirichlet prior taken from all labelled text, less its own uncertainty and a small cost.
Ordinary words lower a running total and telling ones raise it, so a toxic passage is a
segment whose total is maximal.  One linear scan finds all such segments of a text.

The best total that clean text reaches by chance follows an extreme-value law.  It turns
the totals of a text's passages into the chance to see them in a clean text of that length,
and with the share of toxic documents into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.labels import labelled_documents
from tabflow.llm.words import code_points, word_hashes
from tabflow.session import checkpointed, read_table

BUCKETS = 1 << 20
#: Words' worth of labelled text that the prior weighs.
PRIOR_WORDS = 10_000
#: Standard errors by which a log-odds is brought nearer to 0.
CAUTION = 2.0
#: What every word costs a passage.
COST = 0.25
#: Passages that clean texts of the same length hold more often than this are no finding.
EXPECTED = 0.1
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` of the word buckets, the decay ``rate`` of chance totals, and the ``share`` of toxic documents."""

    scores: np.ndarray
    rate: float
    share: float


def _folding() -> np.ndarray:
    """Code points up to 65,535 in lower case, with a blank for all that is neither letter nor digit."""
    folded = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalnum():
            lower = letter.lower()
            folded[code] = ord(lower) if len(lower) == 1 else code
    return folded


def _folded(text: str, folding: np.ndarray) -> np.ndarray:
    codes = code_points(text)
    return np.where(codes < len(folding), folding[np.minimum(codes, len(folding) - 1)], codes)


def word_buckets(codes: np.ndarray) -> np.ndarray:
    return (word_hashes(codes) % np.uint64(BUCKETS)).astype(np.int64)


def count_words(labelled: DataFrame, text: str = "text") -> DataFrame:
    """``bucket``, ``clean`` and ``toxic``: word counts of all labelled documents; bucket -1 counts the documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folding, totals = _folding(), np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for body, label in zip(batch["text"], batch["label"]):
                np.add.at(totals[int(label)], word_buckets(_folded(body or "", folding)), 1)
                totals[int(label), BUCKETS] += 1
        found = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"bucket": np.where(found == BUCKETS, -1, found), "clean": totals[0, found], "toxic": totals[1, found]})

    counted = labelled.select(F.col(text).alias("text"), "label").mapInPandas(count, "bucket int, clean long, toxic long")
    return counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def decay_rate(scores: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of ``sum(chances * exp(rate * scores)) = 1``, by bisection.

    In clean text, totals above ``x`` are about ``exp(-rate * x)`` as frequent as words.
    """
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        above = np.sum(chances * np.exp(np.minimum(middle * scores, 700.0))) > 1
        low, high = (low, middle) if above else (middle, high)
    return high


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> ToxicityModel:
    """Fit on about ``max_rows`` of the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    Without labels of both kinds no word tells anything, and every text gets the share of
    toxic documents, 0 if there is none.
    """
    counts = checkpointed(count_words(labelled_documents(docs, labels, "toxic", max_rows)))
    known = {r["bucket"]: r for r in counts.groupBy((F.col("bucket") < 0).alias("bucket")).agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect()}
    scores = np.full(BUCKETS, -COST, np.float32)
    share = known[True]["toxic"] / (known[True]["clean"] + known[True]["toxic"]) if True in known else 0.0
    words = known.get(False)
    if words is None or not words["clean"] or not words["toxic"]:
        return ToxicityModel(scores, 1.0, share)
    prior = (F.col("clean") + F.col("toxic")) * (PRIOR_WORDS / (words["clean"] + words["toxic"]))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    chance = clean / (words["clean"] + PRIOR_WORDS)
    odds = F.log(toxic / (words["toxic"] + PRIOR_WORDS)) - F.log(chance)
    sure = F.greatest(F.abs(odds) - CAUTION * F.sqrt(1 / toxic + 1 / clean), F.lit(0.0))
    told = counts.filter("bucket >= 0").select("bucket", (F.signum(odds) * sure).alias("odds"), chance.alias("chance"))
    # At most one row for each bucket.
    telling = told.filter("odds <> 0").toPandas()
    scores[telling["bucket"]] += telling["odds"]
    chances = np.append(telling["chance"], max(1 - telling["chance"].sum(), 0.0))
    return ToxicityModel(scores, decay_rate(np.append(scores[telling["bucket"]], -COST), chances), share)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, end, total), found in one pass.

    A new positive stretch joins an earlier segment if the total before that one was lower
    and the total since has reached a new height.  ``below`` leads from each segment to the
    last one that began at a lower total, so no segment is looked at twice.
    """
    signs = np.flatnonzero(np.diff(scores > 0, prepend=False, append=False))
    firsts, ends = signs[::2].tolist(), signs[1::2].tolist()
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float]] = []
    below: list[int] = []
    for first, end in zip(firsts, ends):
        before, after = totals[first], totals[end]
        while True:
            last = len(found) - 1
            while last >= 0 and found[last][2] >= before:
                last = below[last]
            if last < 0 or found[last][3] >= after:
                break
            first, before = found[last][0], found[last][2]
            del found[last:], below[last:]
        found.append((first, end, before, after))
        below.append(last)
    return [(first, end, after - before) for first, end, before, after in found]


def chance_in_clean_text(heights: list[float]) -> float:
    """The chance that a clean text holds passages as telling as these.

    A height is a passage's total times the decay rate, less the log of the text's words.  The
    highest one follows a Gumbel law; several high ones count together by the law of their sum.
    """
    if not heights:
        return 1.0
    high = [h for h in heights if h > -math.log(EXPECTED)]
    if len(high) < 2:
        return -math.expm1(-math.exp(min(-max(heights), 50.0)))
    total, r = sum(high), len(high)
    return math.exp(min(-total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r), 0.0))


def find_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability to be toxic, ``predicted`` (1 from 0.5 on) and ``passages``.

    ``passages`` holds the characters where each toxic passage starts and stops, and its
    total.  Null and empty texts have none and get the share of toxic documents.  Existing
    columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start: int, stop: int, total: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, folding = shared.value, _folding()
        for texts in batches:
            chances, passages = np.ones(len(texts)), []
            for i, body in enumerate(texts):
                codes = _folded(body or "", folding)
                scores = model.scores[word_buckets(codes)]
                segments = maximal_segments(scores)
                heights = [model.rate * total - math.log(len(scores)) for _, _, total in segments]
                chances[i] = chance_in_clean_text(heights)
                telling = [s for s, h in zip(segments, heights) if h > -math.log(EXPECTED)]
                edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False)) if telling else []
                passages.append([{"start": edges[2 * a], "stop": edges[2 * b - 1], "total": total} for a, b, total in telling])
            odds = model.share / np.maximum(model.share + (1 - model.share) * chances, 1e-300)
            yield pd.DataFrame({"score": odds, "passages": passages})

    told = docs.drop("score", "predicted", "passages").withColumn("_toxicity", judge(text))
    told = told.withColumns({"score": F.col("_toxicity.score"), "passages": F.col("_toxicity.passages")}).drop("_toxicity")
    return told.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_toxic_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return find_passages(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
