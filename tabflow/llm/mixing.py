"""Mixing sources to target weights as a min-cost flow.

Documents may belong to several sources.  They are added up by membership pattern, which
leaves a small network: patterns supply words, sources ask for their quota, and each
further repetition of a pattern costs more than the one before.  The flow says how many
words of each pattern to take; a seeded order then picks the documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a pattern that are ordered within one task.
SLICE_ROWS = 100_000

Pattern = tuple[str | None, ...]
#: Stands for no source; None is the name of the source of rows without one.
NOWHERE = object()


def share_out(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float = 2.0) -> dict[str | None, float]:
    """Targets that share ``total`` by weight, none above ``most`` times its source's size.

    What a capped source leaves goes to the others by weight, until none is above its cap.
    """
    targets: dict[str | None, float] = {}
    free = dict(weights)
    while free:
        unit = max(total - sum(targets.values()), 0.0) / sum(free.values())
        full = [s for s, w in free.items() if w * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in free.items()}
        for s in full:
            targets[s] = most * sizes[s]
            del free[s]
    return targets


def route(supply: Mapping[Pattern, int], quotas: Mapping[str | None, float], repeats: int = 2) -> dict[Pattern, float]:
    """Words to take from each pattern so that the quotas are met with as few repetitions as can be.

    The k-th copy of a pattern costs more than all copies before it, so shortest paths use
    up every k-th copy they can reach before any next one.  Each pass of the outer loop
    opens one more copy and augments along the shortest open paths, which may move words
    routed earlier to another source.
    """
    flow: dict[tuple[Pattern, str | None], float] = defaultdict(float)
    members = defaultdict(list)
    for pattern in supply:
        for source in pattern:
            members[source].append(pattern)
    left, missing = dict.fromkeys(supply, 0.0), {s: float(q) for s, q in quotas.items()}
    least = 1e-9 * (1 + sum(missing.values()))
    for _ in range(repeats):
        for pattern, size in supply.items():
            left[pattern] += size
        while True:
            queue = deque(p for p in supply if left[p] > least)
            came: dict = {("pattern", p): NOWHERE for p in queue}
            goal = NOWHERE
            while queue and goal is NOWHERE:
                pattern = queue.popleft()
                for source in pattern:
                    if ("source", source) in came:
                        continue
                    came["source", source] = pattern
                    if missing[source] > least:
                        goal = source
                        break
                    for other in members[source]:
                        if ("pattern", other) not in came and flow[other, source] > least:
                            came["pattern", other] = source
                            queue.append(other)
            if goal is NOWHERE:
                break
            path, source = [], goal
            while source is not NOWHERE:
                pattern = came["source", source]
                path.append((pattern, source, came["pattern", pattern]))
                source = came["pattern", pattern]
            amount = min([missing[goal], left[path[-1][0]], *(flow[p, back] for p, _, back in path if back is not NOWHERE)])
            for pattern, source, back in path:
                flow[pattern, source] += amount
                if back is not NOWHERE:
                    flow[pattern, back] -= amount
            missing[goal] -= amount
            left[path[-1][0]] -= amount
    taken = dict.fromkeys(supply, 0.0)
    for (pattern, _), amount in flow.items():
        taken[pattern] += amount
    return taken


def pattern_sizes(docs: DataFrame, members: str, size: str, max_patterns: int = 50_000) -> dict[Pattern, tuple[int, int]]:
    """Words and documents of each membership pattern.

    They go to the driver, so more than ``max_patterns`` raise an error.
    """
    rows = docs.groupBy(members).agg(F.sum(size).alias("size"), F.count("*").alias("n")).limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError(f"more than {max_patterns} membership patterns")
    return {tuple(r[members] or ()): (r["size"], r["n"]) for r in rows}


def mix(docs: DataFrame, quotas: Mapping[str | None, float], members: str, size: str, key: Sequence[str], seed: int = 11, repeats: int = 2) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each document (0 to ``repeats``).

    ``members`` is the column with the sorted array of a document's sources and ``size``
    its words.  Every document is taken as often as its whole pattern fits; the rest of
    the pattern's words comes from the first documents in the order of a seeded hash of
    ``key``, up to the document nearest to the amount.  Documents of no source get 0, and
    rows equal in ``key`` are taken alike.

    Only sizes and hashes are sorted.  They give each pattern the place in that order up to
    which documents are taken, and ``docs`` itself, texts included, is never shuffled.
    """
    place = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    # As text, so that a missing source is a source like any other.
    pattern = F.to_json(members)
    slim = checkpointed(docs.select(members, size, pattern.alias("mix_members"), place.alias("mix_place")))
    sizes = pattern_sizes(slim, members, size)
    taken = route({p: s for p, (s, _) in sizes.items() if p}, quotas, repeats)
    plan = []
    for names, words in taken.items():
        whole, n = sizes[names]
        base = min(int(words // whole), repeats) if whole else 0
        plan.append((list(names), base, float(words - base * whole), 1 + n // SLICE_ROWS))
    schema = "members array<string>, mix_base int, mix_rest double, mix_slices long"
    plans = docs.sparkSession.createDataFrame(plan, schema).withColumn("mix_members", F.to_json("members")).drop("members")

    placed = slim.select("mix_members", "mix_place", F.col(size).alias("mix_size")).join(F.broadcast(plans), "mix_members")
    placed = placed.withColumn("mix_slice", F.floor(F.col("mix_place") * F.col("mix_slices")))
    totals = placed.groupBy("mix_members", "mix_slice").agg(F.sum("mix_size").alias("mix_words"))
    earlier = Window.partitionBy("mix_members").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("mix_members", "mix_slice", F.coalesce(F.sum("mix_words").over(earlier), F.lit(0)).alias("mix_offset"))
    # Rows at one place share their total.
    within = Window.partitionBy("mix_members", "mix_slice").orderBy("mix_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("mix_offset") + F.sum("mix_size").over(within) - F.col("mix_size") / 2
    reached = placed.join(offsets, ["mix_members", "mix_slice"]).withColumn("mix_middle", middle).filter("mix_middle <= mix_rest")
    last = reached.groupBy("mix_members").agg(F.max("mix_place").alias("mix_last"))
    # One row a pattern, and their number is limited.
    decided = checkpointed(plans.join(last, "mix_members", "left").select("mix_members", "mix_base", F.coalesce("mix_last", F.lit(-1.0)).alias("mix_last")))
    copies = F.coalesce(F.col("mix_base") + (place <= F.col("mix_last")).cast("int"), F.lit(0))
    joined = docs.withColumn("mix_members", pattern).join(F.broadcast(decided), "mix_members", "left")
    return joined.withColumn("copies", F.least(copies, F.lit(repeats))).drop("mix_members", "mix_base", "mix_last")


def cycle_quotas(sizes: Mapping[str | None, int], weights: Sequence[int] = (3, 1, 2), share: float = 1.5) -> dict[str | None, float]:
    """Targets of ``share`` times all words, with weights dealt to the sources by name, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    dealt = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    return share_out(sizes, dealt, share * sum(sizes.values())) if names else {}


def count_words(text: str) -> Column:
    """Words of a text, parted by blanks and the control characters 9 to 13; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_by_source(docs: DataFrame, size: str = "size") -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """``docs`` with ``copies`` when each belongs to its ``source`` alone, and the sources' sizes and targets.

    ``docs`` has ``doc_id``, and ``size`` names the column with the words of each document.
    """
    docs = docs.withColumn("mix_source", F.array("source"))
    sizes = {p[0]: words for p, (words, _) in pattern_sizes(docs, "mix_source", size).items()}
    quotas = cycle_quotas(sizes)
    mixed = mix(docs, quotas, "mix_source", size, ["doc_id", size])
    return mixed.drop("mix_source"), sizes, quotas


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("size"))
    mixed, sizes, quotas = mix_by_source(checkpointed(docs))
    sources = spark.createDataFrame([(s, sizes[s], float(quotas[s])) for s in sizes], "name string, source_size long, target double")
    told = mixed.join(sources, mixed["source"].eqNullSafe(sources["name"]), "left")
    return told.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
