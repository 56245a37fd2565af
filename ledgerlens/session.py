"""Where jobs keep their outputs, checkpoints and stream progress.

Every job that writes (exports, upserted tables, stream checkpoints, saved
models) writes below one shared folder: the one the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage
(HDFS, an object store), so a lost executor or a restarted driver finds the same
files again. Only a local session without the setting gets a fresh folder of its
own, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs write below.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session without
    it gets a new temporary folder, which is also registered as the session's
    checkpoint folder so that ``DataFrame.checkpoint()`` works. Any other master
    without the setting is an error: a machine-local folder would not survive the
    loss of that machine.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or object storage) so that outputs survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_checkpoint_dir(spark).rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the work root for one job's files, e.g. ``job_dir(spark, "exports", "features")``."""
    return "/".join([work_root(spark), "ledgerlens", *parts])


def stored(df: DataFrame) -> DataFrame:
    """``df`` as computed now, read back from parquet files of its own below the work root.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors, but the
    files are encoded and compressed, so they take a fraction of the space.
    """
    folder = job_dir(df.sparkSession, "steps", run_id())
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def source_key(tables_dir: str) -> str:
    """A short name for a folder of input tables, so that jobs keep the outputs of different inputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def run_id() -> str:
    """A fresh identifier for one run of a job (used for staging folders)."""
    return uuid.uuid4().hex
