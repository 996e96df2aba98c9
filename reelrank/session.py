"""Session-level settings the jobs rely on.

Jobs that write (versioned tables, models, streaming progress) keep their files
under the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster the library never invents a machine-local folder: if the session has no
checkpoint directory, writing jobs fail with a clear message instead.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that make the plans of this library behave well at scale.  They are
# applied only where the caller has not chosen a value.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings the plans need.  A union of two inputs hash-partitioned on the same
# keys may otherwise claim that partitioning; when an aggregate or join on those
# keys then skips its shuffle, Spark can fail zipping partitions of unequal count
# (seen when merging submissions into a freshly merged table).
REQUIRED_CONF = {
    "spark.sql.unionOutputPartitioning": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it has none."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext.

    On a cluster it must be configured.  A local-mode session runs every task on
    this one machine, so there a fresh temporary folder is shared by all tasks
    and is used when none is configured.
    """
    path = checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "This job writes durable state: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster."
            )
        path = tempfile.mkdtemp(prefix="reelrank-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a writing job, under the checkpoint directory."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/reelrank/{purpose}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, tables: str, job: str) -> str:
    """The lasting folder in which a job finds what earlier runs on the same tables left.

    ``spark.reelrank.state`` names one state for all jobs, so that each sees what the others
    wrote.  Where it is unset, each job has a state of its own beside the checkpoints.
    """
    shared = spark.conf.get("spark.reelrank.state", None)
    if shared:
        require_checkpoint_dir(spark)
        return shared.rstrip("/")
    # Spark adds a folder per application to the checkpoint folder that was named.
    inner = require_checkpoint_dir(spark).rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or inner.rpartition("/")[0]
    of_tables = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:12]
    return f"{named.rstrip('/')}/reelrank/state/{of_tables}/{job}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the truncated plan."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
