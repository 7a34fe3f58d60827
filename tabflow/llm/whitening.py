"""Whitening of embeddings on their leading principal components.

The components are found by subspace iteration.  A block of vectors Q goes through a
Chebyshev polynomial of the covariance, which grows on the wanted end of the spectrum and
stays small on the rest; then it is made orthonormal and rotated to the eigenvectors inside
its span.  The covariance itself is never built: every step of the polynomial is one pass
over the centred vectors, which adds up X'(XQ) in parallel.  The iteration ends when the
residuals certify the components.

Vectors are first rounded to whole numbers, and each distinct one counts once in the fit, so
copies do not pull the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import read_table, stored

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
#: Largest residual, as a share of the largest eigenvalue, with which a component is certified.
RESIDUAL = 1e-13
#: Components whose eigenvalue is a smaller share of the total have no spread to scale to one.
LEAST_SHARE = 1e-12
#: Polynomial steps between two rotations.
DEGREE = 8


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the ``n`` fitted vectors, unit ``components`` as columns, their ``eigenvalues`` and the covariance's ``trace``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """``floor(64 c) + 1,000,000`` of every entry; null where an entry is null, not finite or beyond 10^12."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 1e12))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of column ``x``, one a row."""
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _summed(fit: DataFrame, width: int, columns: int, kind: str, part) -> np.ndarray:
    """The sum over all batches of ``part(rows)``, a matrix of ``width`` rows: added up in each task, then in Spark."""
    names = [f"c{k}" for k in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b, width)) for b in batches if b.num_rows), np.zeros((width, columns), np.int64 if kind == "long" else np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *[pa.array(c) for c in np.ascontiguousarray(total.T)]], ["row", *names])

    parts = fit.select("x").mapInArrow(add, ", ".join(["row long", *[f"{c} {kind}" for c in names]]))
    rows = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).orderBy("row").toPandas()
    return rows[names].to_numpy() if len(rows) else np.zeros((width, columns))


def leading_components(fit: DataFrame, width: int, wanted: int = COMPONENTS, seed: int = 3, most_passes: int = 2000) -> Whitening:
    """The ``wanted`` leading components of the stored, distinct vectors ``x`` of ``fit``.

    Raises ``RuntimeError`` if they are not certified after ``most_passes`` passes.
    """
    n = fit.count()
    sums = _summed(fit, width, 1, "long", lambda rows: rows.sum(axis=0)[:, None])[:, 0]
    # Subtracting whole numbers first keeps all digits of the centred entries.
    whole, rest = np.divmod(sums, max(n, 1))
    centre = lambda rows: (rows - whole) - rest / n

    def times(q: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = centre(rows)
            return centred.T @ (centred @ q)

        return _summed(fit, width, q.shape[1], "double", part) / n

    trace = float(_summed(fit, width, 1, "double", lambda rows: (centre(rows) ** 2).sum(axis=0)[:, None]).sum() / max(n, 1))
    if not trace:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), trace, 0.0)
    size, wanted = min(width, 3 * wanted), min(width, wanted)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, size)))[0]
    image, passes = times(block), 1
    while True:
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if off <= RESIDUAL * values[0]:
            break
        if passes > most_passes:
            raise RuntimeError(f"components still off by {off / values[0]:.1e} after {passes} passes")
        # Damp everything between 0 and the block's smallest value.
        half = max(values[-1], LEAST_SHARE * trace) / 2
        before, now = block, (image - half * block) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (times(now) - half * now) / half - before
        block = np.linalg.qr(now)[0]
        image, passes = times(block), passes + DEGREE
    kept = values[:wanted] > LEAST_SHARE * trace
    components, values = block[:, :wanted][:, kept], values[:wanted][kept]
    spread = components.T @ image[:, :wanted][:, kept] / np.sqrt(np.outer(values, values))
    return Whitening(n, sums, components, values, trace, float(np.abs(spread - np.eye(len(values))).max(initial=0.0)))


def whiten(vectors: DataFrame, vector: str = "vector", wanted: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the other columns of ``vectors`` with ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the squared distance from the mean, times ``n`` squared, null if it has
    over 63 bits.  Vectors with missing or infinite entries take no part, nor do those of
    another length than most.  Repeated rows are kept, and count once in the fit.  Without any
    spread there are no components and no rows.  Existing columns of these names are replaced.
    """
    own = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
    others = [c for c in vectors.columns if c not in (vector, "x", *own)]
    rows = stored(vectors.select(*others, whole_numbers(F.col(vector)).alias("x")).filter("x IS NOT NULL"), "whole_numbers")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 1
    rows = rows.filter(F.size("x") == width)
    model = leading_components(stored(rows.select("x").distinct(), "fit"), width, wanted)
    scaled = model.components / np.sqrt(model.eigenvalues)
    whole, rest = np.divmod(model.sums, max(model.n, 1))

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        entries = x.flatten().to_numpy().reshape(-1, width)
        off = model.n * (entries - whole) - rest
        fits = (off.astype(np.float64) ** 2).sum(axis=1) < 9e18
        whitened = (((entries - whole) - rest / max(model.n, 1)) @ scaled).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(entries) + 1) * scaled.shape[1], pa.int32()), pa.array(whitened))
        return pa.StructArray.from_arrays([pa.array((off**2).sum(axis=1), mask=~fits), lists], ["deviation", "whitened"])

    shares = F.split(F.lit(",".join(repr(float(v / model.trace)) for v in model.eigenvalues)), ",")
    told = rows.select(*others, project("x").alias("_told"))
    told = told.select(*others, "_told.deviation", F.posexplode("_told.whitened").alias("_at", "whitened"))
    return told.select(
        *others,
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_at")).cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
