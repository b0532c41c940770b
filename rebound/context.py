"""Where jobs keep intermediate and owned data.

Jobs never invent machine-local folders: they work under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so nothing written
by one run is ever cleaned up by another.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    A single-machine session (``local`` master) without the setting gets a fresh folder of
    its own; on a cluster the setting is required, since executors must share the folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rebound-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job."""
    return f"{shared_dir(spark)}/rebound/runs/{purpose}-{uuid.uuid4().hex}"


def owned_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A stable folder owned by a job, keyed by its input (for example the tables folder)."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/rebound/owned/{purpose}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the session has not done so."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rebound/checkpoints")
