"""Importance resampling, toxic passages and whitening on small made-up rows, compared with plain computations."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import importance, toxicity, whitening

ODD = [None, "", " \n\n ", "###", "é" * 30_000, "A b\n" * 9_000, "a b\na b\nc", "x\n\ny z"]


def invented(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 2)) for _ in range(n))


def plain_weights(texts, target, longest):
    """Feature counts and weights, counted text by text."""

    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]

    ours, theirs = [features(t) for t in texts], [features(t) for t in target]
    s, t = (np.bincount(np.array(list(itertools.chain(*x)), int), minlength=importance.BUCKETS) for x in (ours, theirs))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10_000) / ((s[b] + 1) * (t.sum() + 10_000))))
    return [(len(x), sum(map(gain, x)) // len(x) if x else 0) for x in ours]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_counting_text_by_text(spark, longest):
    texts = [f"{invented(i, 12)}\n{invented(i % 3, 9)}\n{invented(i, 3)}" for i in range(40)] + ODD + ODD[:2]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, weight string")
    target = [invented(1, 30), None, "x\ny Z"]
    out = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest).collect()
    told = {r.doc_id: r for r in out}
    assert len(out) == len(texts)
    assert [(told[i].n_features, told[i].weight) for i in range(len(texts))] == plain_weights(texts, target, longest)
    draw = int(hashlib.sha256(b"2024:7").hexdigest()[:8], 16)
    assert told[7].score == told[7].weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
    able = sorted((-r.score, r.doc_id) for r in out if r.n_words >= 20)
    assert {told[i].rank: i for _, i in able if told[i].rank} == {k + 1: i for k, (_, i) in enumerate(able[: len(able) * 30 // 100])}


def test_resampling_without_documents_or_target(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.resample(none, docs).count() == 0
    assert importance.resample(docs, none).first().n_features == 2


def test_segments_are_the_maximal_ones():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.integers(-4, 4, rng.integers(1, 14)).astype(float)
        totals = np.concatenate([[0], np.cumsum(scores)])

        # By definition: cut out the best segment (the shortest of equals), then look left and right of it.
        def split(low, high):
            best = max(((totals[b] - totals[a], a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            if best[0] <= 0:
                return []
            return [*split(low, best[2]), best[0], *split(best[3], high)]

        assert [s for _, _, s in toxicity.maximal_segments(scores)] == split(0, len(scores))


def test_toxic_passages_are_found(spark):
    # Made-up insults in made-up prose.
    texts = [invented(i, 80) + (" you zonk, vile ZONK grub! " if i % 5 == 0 else " ") + invented(900 + i, 80) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(1000 + i, t, 0.5) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (4, None)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity.find_passages(docs, toxicity.train(docs, labels)).collect()}
    assert all(out[i].predicted == int(i % 5 == 0) for i in range(300))
    found = [texts[200][p.start : p.stop] for p in out[200].passages]
    assert len(found) == 1 and "zonk" in found[0] and len(found[0]) < 80
    assert all(out[1000 + i].predicted == 0 and 0 <= out[1000 + i].score <= 1 for i in range(len(ODD)))


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.find_passages(docs, toxicity.train(docs, labels)).collect()] == [0.0, 0.0]
    assert toxicity.find_passages(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 30)) @ np.diag(np.linspace(3, 0.5, 30))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(500, vectors[0].tolist(), 1)]
    odd = [(600, None, 1), (601, [None] * 30, 1), (602, [float("inf")] * 30, 1), (603, [1.0], 1), (604, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n int")
    out = whitening.whiten(table, wanted=5).toPandas()
    assert len(out) == 5 * 401 and out.identity_error.max() < 1e-9 and set(out.n) == {400}
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ components[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = out[out.vec_id < 500].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    deviation = out[out.vec_id == 500].deviation.iloc[0]
    assert deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[0], x.sum(axis=0)))


def test_whitening_without_spread(spark):
    same = spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("vector"))
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.range(5).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(2.0)).alias("vector"))
    assert whitening.whiten(line).count() == 5
