"""Quality classifier: a factorisation machine over words, structure and metadata.

The machine gives every feature a weight and a short vector; the product of two vectors
weighs the pair.  MLlib scores all pairs in linear time, as half the difference between
the square of the summed vectors and the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tabflow.llm.labels import labelled_documents
from tabflow.llm.words import code_points, word_hashes
from tabflow.session import checkpointed, read_table

#: Few enough that a training step stays cheap: MLlib fills a gradient of this size per row.
BUCKETS = 1 << 9
SIGNS = np.isin(np.arange(128), [ord(c) for c in "!#$%&*+/<=>?@\\^_`{|}~"])
THRESHOLD = 0.3


def _structure(text: str, codes: np.ndarray, words: np.ndarray, chars: float) -> list[float]:
    """Shares of capitals, digits and signs, of distinct words and lines, and the scaled lengths."""
    size, count = max(len(codes), 1), max(len(words), 1)
    lines = text.split("\n")
    return [
        np.count_nonzero((codes >= 65) & (codes <= 90)) / size,
        np.count_nonzero((codes >= 48) & (codes <= 57)) / size,
        np.count_nonzero(SIGNS[np.minimum(codes, 127)]) / size,
        len(np.unique(words)) / count,
        len(set(lines)) / len(lines),
        min(size / count / 20, 2.0),
        np.log1p(max(chars, 0.0)) / 10,
    ]


@F.pandas_udf(ArrayType(FloatType()))
def _features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, lengths in batches:
        rows = []
        for text, chars in zip(texts, lengths.fillna(0), strict=True):
            text = text or ""
            codes = code_points(text)
            words = word_hashes(codes)
            counts = np.bincount((words % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            unit = counts / max(np.linalg.norm(counts), 1.0)
            rows.append(np.concatenate([unit, _structure(text, codes, words, chars)]).astype(np.float32))
        yield pd.Series(rows, dtype=object)


def featurise(docs: DataFrame, text: str = "text", chars: str = "n_chars") -> DataFrame:
    """``docs`` with ``_features``: hashed words, statistics of the text's structure and its recorded length.

    A null text counts as empty and a missing length as 0.
    """
    return docs.withColumn("_features", array_to_vector(_features(F.col(text), F.col(chars).cast("double"))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 7) -> FMClassificationModel | None:
    """Fit on about ``max_rows`` of the documents that ``labels`` (``doc_id``, ``quality``) marks; None if it marks none.

    Labels that are null are ignored, and a document labelled both ways counts as good.
    """
    labelled = labelled_documents(docs, labels, "quality", max_rows, seed)
    rows = featurise(labelled).select("_features", "label")
    rows = checkpointed(rows.repartition(docs.sparkSession.sparkContext.defaultParallelism))
    if rows.isEmpty():
        return None
    machine = FMClassifier(
        featuresCol="_features", factorSize=4, maxIter=120, miniBatchFraction=0.5, stepSize=0.05, regParam=1e-5, seed=seed,
        probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
    )
    return machine.fit(rows)


def score(docs: DataFrame, model: FMClassificationModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``predicted``, 1 from 0.3 on.

    Without a model every document gets 0.5.  Existing columns of these names are replaced.
    """
    if model is None:
        scored = docs.withColumn("score", F.lit(0.5))
    else:
        scored = model.transform(featurise(docs)).withColumn("score", vector_to_array("_probability")[1])
    return scored.drop("_features", "_raw", "_probability", "_prediction").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
