"""Near-duplicate documents by a chosen-path join over word shingles.

A document is the set of its five-word shingles, and two are linked if their sets'
Jaccard similarity is at least 0.8.  Each run splits the sets along shared shingles: at
every level a set follows the few of its shingles that a seeded hash of the path selects,
so similar sets tend to end in the same bucket and others part.  Buckets are compared by
brute force.  Runs repeat until the chance to miss a link is below the target.

Documents with equal sets are one node throughout, so copies are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.components import connected_components
from tabflow.llm.words import code_points, mix, word_hashes
from tabflow.llm.workers import frees_memory
from tabflow.session import checkpointed, read_table, run_dir

SHINGLE = 5
THRESHOLD = 0.8
DEPTH = 3
#: Places of a sketch, and the estimated similarity below which a pair is not worth an exact look.
PLACES = 64
HOPEFUL = 0.45
#: Sets of one bucket that are compared in one task; larger buckets are compared block by block.
BLOCK = 1024
#: Entries of the set-by-shingle matrix that a comparison holds at once.
CELLS = 1 << 23


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles; a shorter text is one shingle, an empty one none."""
    words = word_hashes(code_points(text or ""))
    if len(words) == 0:
        return words
    last = max(len(words) - SHINGLE + 1, 1)
    joined = np.zeros(last, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        joined = (joined + words[k : k + last]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mix(joined))


def runs_needed(recall: float, threshold: float = THRESHOLD, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A path of such a pair goes on through a Poisson number of shared shingles, one or more on average.
    """
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def path_buckets(shingles: np.ndarray, runs: int) -> np.ndarray:
    """Buckets in which the set ends, over all runs."""
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    limit = np.uint64(min(1 / (THRESHOLD * max(len(shingles), 1)), 1.0) * ((1 << 64) - 2048))
    for _ in range(DEPTH):
        found = []
        for at in range(0, len(shingles), 1 << 14):
            part = shingles[at : at + (1 << 14)]
            chosen = mix(part[None, :] ^ paths[:, None])
            path, shingle = np.nonzero(chosen <= limit)
            found.append(mix(paths[path] + part[shingle] * np.uint64(0x9FB21C651E98DF25)))
        paths = np.concatenate(found) if found else paths[:0]
    return np.unique(paths)


def _signature(shingles: np.ndarray) -> int:
    """One number for the whole set; 0 for the empty one."""
    return int(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))).view(np.int64)) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> bytes:
    """Bits of the smallest shingle that falls on each of 64 places, 0 where there is none."""
    smallest = np.zeros(PLACES, np.uint8)
    places, first = np.unique(shingles % np.uint64(PLACES), return_index=True)
    smallest[places.astype(np.int64)] = (shingles[first] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return smallest.tobytes()


def compare(sets: list[np.ndarray], first: int) -> np.ndarray:
    """Which of the ``first`` leading sets are linked to which of all ``sets``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    number = np.cumsum(counts > 1) - 1
    owner, column, width = owner[shared], number[column[shared]], int((counts > 1).sum())
    common = np.zeros((first, len(sets)), np.float32)
    step = max(CELLS // len(sets), 1)
    for at in range(0, width, step):
        inside = (column >= at) & (column < at + step) if width > step else slice(None)
        table = np.zeros((len(sets), min(step, width - at)), np.float32)
        table[owner[inside], column[inside] - at] = 1
        common += table[:first] @ table.T
    return common >= THRESHOLD * (sizes[:first, None] + sizes[None, :] - common) - 1e-3


def _new_pairs(row) -> tuple[np.ndarray, int, np.ndarray]:
    """The order of a bucket's members, how many lead, and which of those to compare with which member.

    Leading are the members of the lower block, or all where a block meets itself.
    Pairs that also meet in an earlier bucket are left to that one.  Sets of too different
    size cannot be similar, and their sketches rule out most of the others.
    """
    order = np.argsort(row.sides, kind="stable")
    across = row.low != row.high
    first = int((np.array(row.sides) == 0).sum()) if across else len(order)
    buckets = [np.array(row.buckets[i]) for i in order]
    owner = np.repeat(np.arange(len(order)), [len(b) for b in buckets])
    names = np.concatenate(buckets)
    owner, names = owner[names < row.bucket], names[names < row.bucket]
    names, column = np.unique(names, return_inverse=True)
    table = np.zeros((len(order), len(names)), np.float32)
    table[owner, column] = 1
    pairs = table[:first] @ table.T == 0
    sizes = np.array(row.sizes)[order]
    pairs &= np.minimum(sizes[:first, None], sizes) >= THRESHOLD * np.maximum(sizes[:first, None], sizes)
    sketches = np.stack([np.frombuffer(row.sketchs[i], np.uint8) for i in order])
    for i in np.flatnonzero(pairs.any(axis=1)):
        alike = ((sketches == sketches[i]) & (sketches > 0)).sum(axis=1)
        pairs[i] &= alike >= HOPEFUL * ((sketches > 0) | (sketches[i] > 0)).sum(axis=1)
    if across:
        pairs[:, :first] = False
    else:
        np.fill_diagonal(pairs, False)
    return order, first, pairs


def _to_compare(row) -> Iterator[tuple[int, int]]:
    """(node, side) of the members that have someone to be compared with."""
    order, first, pairs = _new_pairs(row)
    needed = pairs.any(axis=0)
    needed[:first] |= pairs.any(axis=1)
    for i in order[needed]:
        yield row.nodes[i], row.sides[i]


def _smallest_reached(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member the smallest node among itself and all that its links lead to, over any number of steps."""
    smallest, left = nodes.copy(), np.ones(len(nodes), bool)
    for i in np.argsort(nodes):
        found = left & (np.arange(len(nodes)) == i)
        while found.any():
            smallest[found] = nodes[i]
            left &= ~found
            found = left & linked[found].any(axis=0)
    return smallest


def _count_links(row) -> Iterator[tuple[int, int, int]]:
    """(node, links, smallest node of its connected part) for the members of a bucket that have links.

    One row a member keeps every part connected, however many links it has.
    """
    order, first, pairs = _new_pairs(row)
    nodes, weights = np.array(row.nodes)[order], np.array(row.weights)[order]
    linked = np.zeros((len(order), len(order)), bool)
    linked[:first] = pairs & compare([np.frombuffer(row.sets[i], np.uint32) for i in order], first)
    linked |= linked.T
    smallest = _smallest_reached(nodes, linked)
    for i in np.flatnonzero(linked.any(axis=1)):
        yield nodes[i], weights[linked[i]].sum(), smallest[i]


def text_classes(docs: DataFrame, recall: float = 0.995) -> DataFrame:
    """``text_key`` (xxhash64 of ``text``), ``node``, ``class_node`` and ``n_links`` of every distinct text.

    ``node`` stands for the document's set of shingles; documents of one class, linked
    directly or through others, share ``class_node``.  ``n_links`` counts the other
    documents at a similarity of 0.8 or more.  Null and empty texts have no shingles and
    are equal to each other only.
    """
    spark = docs.sparkSession
    runs = runs_needed(recall)

    @F.pandas_udf("node long, size int, sketch binary, buckets array<long>")
    @frees_memory
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t) for t in texts]
            told = {"node": [_signature(s) for s in sets], "size": [len(s) for s in sets], "sketch": [_sketch(s) for s in sets]}
            yield pd.DataFrame(told | {"buckets": [path_buckets(s, runs).view(np.int64) for s in sets]})

    @F.pandas_udf("binary")
    @frees_memory
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(shingle_set(t) >> np.uint64(32)).astype(np.uint32).tobytes() for t in texts], dtype=object)

    @frees_memory
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row.bucket, row.low, row.high, *x) for row in batch.itertuples(index=False) for x in _to_compare(row)]
            yield pd.DataFrame(found, columns=["bucket", "low", "high", "node", "side"])

    @frees_memory
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for row in batch.itertuples(index=False) for x in _count_links(row)]
            yield pd.DataFrame(found, columns=["node", "links", "other"])

    path = run_dir(spark, "shingles")
    docs.select(F.xxhash64("text").alias("text_key"), sketch("text").alias("s")).select("text_key", "s.*").write.parquet(path)
    stored = spark.read.parquet(path)
    nodes = stored.groupBy("node").agg(F.count("*").alias("weight"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.min("text_key").alias("text_key"))

    # Buckets with more than one node; of those with the same nodes, one.
    placed = stored.select("node", F.explode("buckets").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).filter("n > 1")
    shared = shared.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    placed = checkpointed(placed.join(shared, "bucket"))

    own = checkpointed(placed.groupBy("node").agg(F.collect_list("bucket").alias("buckets")).join(nodes, "node"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = placed.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks).cast("int")})
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    members = members.select("bucket", low, high, "node", (F.col("block") > F.col("other")).cast("int").alias("side"))

    def gathered(rows: DataFrame, *columns: str) -> DataFrame:
        lists = [F.collect_list(F.col(c)).alias(f"{c}s") for c in ("node", "side", "weight", "size", "sketch", *columns)]
        return rows.groupBy("bucket", "low", "high").agg(*lists, F.collect_list("buckets").alias("buckets")).filter(F.size("nodes") > 1)

    # Only members with a partner that no earlier bucket gives them take their shingles along.
    members = gathered(members.join(own, "node")).mapInPandas(choose, "bucket long, low int, high int, node long, side int")
    members = checkpointed(members)
    needed = own.join(members.select("node").distinct(), "node", "left_semi").select("node", "text_key")
    # One text per such node.  Half of each hash tells the shingles of a bucket apart.
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(needed, "text_key")
    sets = texts.groupBy("node").agg(F.first("text").alias("text")).select("node", shingles("text").alias("set"))
    links = gathered(members.join(own, "node").join(sets, "node"), "set").mapInPandas(count, "node long, links long, other long")
    links = checkpointed(links)

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    told = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    told = told.select("node", F.coalesce("root", "node").alias("class_node"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return stored.select("text_key", "node").distinct().join(told, "node")


def near_duplicates(docs: DataFrame, recall: float = 0.995) -> DataFrame:
    """``docs`` with the ``node``, ``class_node`` and ``n_links`` of :func:`text_classes`; existing columns of these names are replaced."""
    classes = text_classes(docs, recall).withColumnRenamed("text_key", "_text_key")
    kept = docs.drop("node", "class_node", "n_links").withColumn("_text_key", F.xxhash64("text"))
    return kept.join(classes, "_text_key").drop("_text_key")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of every class: the one with the smallest ``doc_id``, whole rows deciding ties; a null id comes last."""
    columns = docs.columns
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*columns))
    classes = text_classes(docs).select(F.col("text_key").alias("_text_key"), F.col("class_node").alias("_class"))
    best = docs.withColumn("_text_key", F.xxhash64("text")).join(classes, "_text_key").groupBy("_class")
    return best.agg(F.min_by(F.struct(*columns), order).alias("_kept")).select("_kept.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document; a class is named by its smallest document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    told = checkpointed(near_duplicates(docs).select("doc_id", "class_node", "n_links"))
    names = told.groupBy("class_node").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return told.join(names, "class_node").select("doc_id", "class_id", "n_links", "class_size")
