"""Removal of passages that repeat, within and across documents.

Texts are cut into content-defined chunks of a few words and every chunk gets a digest.
Of equal chunks one stays; the others go where enough of them stand in a row.  As cuts
depend only on the text around them, inserted words do not hide a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.chunks import cut_points
from tabflow.llm.words import code_points, word_hashes
from tabflow.llm.workers import frees_memory
from tabflow.session import read_table, run_dir

#: Repeated characters or words in a row that are removed.  Either is fifty words less the chunks cut by their
#: ends: words where they are short, characters where they are long or not parted by blanks.
LEAST_RUN = 160
LEAST_WORDS = 24


def chunk_digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """For each text the 64-bit digests of its chunks and where they end."""
    for batch in texts:
        digests, stops = [], []
        for text in batch:
            cuts = cut_points(code_points(text), 2, 7, 16, 128) if text else []
            found = [xxhash.xxh3_64_intdigest(text[a:b].encode()) for a, b in zip([0, *cuts], cuts)]
            digests.append(np.array(found, np.uint64).view(np.int64))
            stops.append(np.array(cuts, np.int32))
        yield pd.DataFrame({"digests": digests, "stops": stops})


def cut_out(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Texts without the runs of repeated chunks, and how many characters went."""
    for texts, starts, stops, least, least_words in batches:
        kept, removed = [], []
        for text, begins, ends, shortest, fewest in zip(texts, starts, stops, least, least_words):
            if begins is None or text is None:
                kept.append(text)
                removed.append(0)
                continue
            runs: list[list[int]] = []
            for a, b in zip(begins.tolist(), ends.tolist()):
                if runs and runs[-1][1] == a:
                    runs[-1][1] = b
                else:
                    runs.append([a, b])
            runs = [r for r in runs if r[1] - r[0] >= shortest or len(word_hashes(code_points(text[r[0] : r[1]]))) >= fewest]
            edges = [0, *[x for r in runs for x in r], len(text)]
            kept.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
        yield pd.DataFrame({"text": kept, "removed_chars": removed})


def remove_repeats(docs: DataFrame, least_run: int = LEAST_RUN, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_chars``.

    Every passage keeps one occurrence.  Rows equal in ``doc_id`` and text are one document
    delivered twice and keep the same text.  Null and empty texts stay as they are, and a
    text that only repeats others becomes empty.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "removed_chars"]
    keyed = docs.select(*columns, F.xxhash64("doc_id", "text").alias("_key"))
    digest = F.pandas_udf(frees_memory(chunk_digests), "digests array<long>, stops array<int>")
    path = run_dir(spark, "chunks")
    keyed.select("_key", digest("text").alias("c")).select("_key", "c.*").write.parquet(path)
    stored = spark.read.parquet(path)

    chunks = stored.select("_key", "stops", F.posexplode("digests").alias("at", "digest"))
    begin = F.when(F.col("at") == 0, 0).otherwise(F.get("stops", F.col("at") - 1))
    chunks = chunks.select("digest", "_key", begin.alias("start"), F.get("stops", F.col("at")).alias("stop"))
    first = chunks.groupBy("digest").agg(F.min(F.struct("_key", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = chunks.join(first, "digest").filter(F.struct("_key", "start") != F.col("first"))
    spans = again.groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_spans"))

    cut = F.pandas_udf(frees_memory(cut_out), "text string, removed_chars long")
    joined = keyed.join(spans, "_key", "left").withColumn("_cut", cut("text", "_spans.start", "_spans.stop", F.lit(least_run), F.lit(least_words)))
    return joined.select(*[F.col("_cut.text").alias(c) if c == "text" else F.col(c) for c in columns], "_cut.removed_chars")


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeats(read_table(spark, folder, "documents"))
