"""The shared folder that jobs write their tables, quarantines and checkpoints to.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (a shared
file system such as HDFS or an object store), so written tables survive the
loss of any executor. A session without that setting gets a fresh folder of
its own only when it runs in local mode, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session, set up for local sessions if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect sessions only expose the SQL configuration
    root = sc.getConf().get(CHECKPOINT_KEY, None) if sc is not None else None
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()  # set in code with setCheckpointDir
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster session must name a shared folder")
        root = tempfile.mkdtemp(prefix="quarry-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    if not job.replace("_", "").isalnum():
        raise ValueError(f"job name must be alphanumeric: {job!r}")
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where several steps read the same derived table, so the joins
    behind it run once and a lost executor does not send the work back to
    the raw input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
