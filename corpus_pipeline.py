"""From raw documents to token ids: the stages of a training corpus, each stored before the next one reads it.

Columns that a stage does not know stay as they are.  Null and empty texts go in the first
stage, as they are in no language.  Repeated rows are near duplicates of each other, so one
of them stays; of equal ids the whole row decides which.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import bpe, jaccard_join, language, mixing, substring_dedup
from tabflow.session import read_table, run_dir

#: Probability below which a document counts as being in no known language.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without letters or with no likely language go."""
    told = docs.withColumn("_told", language.predict(spark, language.train(docs), F.col("text")))
    return told.filter((F.col("_told.lang") != language.UNKNOWN) & (F.col("_told.score") >= LEAST_LANGUAGE_SCORE)).drop("_told")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return jaccard_join.keep_one_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that others hold; those of which nothing is left go."""
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others")
    cleaned = substring_dedup.remove_repeats(docs.select("doc_id", "text", others))
    kept = cleaned.filter(F.col("text").rlike(mixing.WORD))
    length = F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[changed.get(c, F.col("_others")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights: a document appears as often as the mix takes it."""
    counted = docs.select("doc_id", "source", mixing.count_words("text").alias("size"), F.struct(*docs.columns).alias("_document"))
    mixed, _, _ = mixing.mix_by_source(counted)
    repeated = mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("_document.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return docs.withColumn("token_ids", bpe.encode(spark, F.col("text"), bpe.default_vocabulary()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
