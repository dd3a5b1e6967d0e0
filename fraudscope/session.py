"""Where jobs keep checkpoints and outputs.

Jobs write intermediate tables and results under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well.

    Raises on a cluster session that names no folder: a machine-local
    fallback would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="fraudscope-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/fraudscope/{name}/{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    shared_root(spark)
