"""Session helpers: where jobs keep intermediate tables and how they read inputs.

Jobs never change session settings.  Intermediate tables, stream checkpoints and
the stream sinks used by the ``run_*`` helpers go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a private scratch folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    On a cluster the setting is required, because a machine-local folder would not be
    visible to executors that replace lost ones.  A local-mode session without it gets a
    fresh folder under the system temp dir, registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="tabflow-")
    sc.setCheckpointDir(scratch)
    return scratch


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def sized_session(spark: SparkSession, rows: int, rows_per_partition: int) -> SparkSession:
    """A session with the settings of ``spark`` but one shuffle partition per ``rows_per_partition`` rows, never more than ``spark`` has.

    A stream keeps as many state partitions as its session has shuffle partitions when it first
    starts, and every micro-batch stores each of them, so a small feed wants few.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = min(int(spark.conf.get(partitions)), max(1, -(-rows // rows_per_partition)))
    sized = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if sized.conf.get(name, None) != value and sized.conf.isModifiable(name):
            sized.conf.set(name, value)
    sized.conf.set(partitions, wanted)
    return sized


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new run folder and read back, so that Spark knows its real size."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several actions that must agree, so it is computed once
    and survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
