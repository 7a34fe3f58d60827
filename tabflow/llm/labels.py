"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, column: str, max_rows: int, seed: int = 7) -> DataFrame:
    """``docs`` with ``label`` (0.0 or 1.0) for those that ``labels`` (``doc_id``, ``column``) marks.

    About ``max_rows`` labelled documents, chosen by a seeded hash of their id, are used, so
    the labels are small enough to send to every task and the texts stay where they are.
    Null labels are ignored, and a document labelled both ways counts as 1.
    """
    known = labels.dropna(subset=["doc_id", column]).groupBy("doc_id").agg(F.max(column).cast("double").alias("label"))
    share = max_rows / max(labels.count(), 1)
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.drop("label").join(F.broadcast(known), "doc_id")
