"""Session helpers: a local session for tests and tools, and the shared work folder.

Library operators never change session settings; they take the session they are
given.  Jobs that must persist intermediate state (streams, upserts, lineage
cuts) write under the cluster's shared checkpoint folder, read from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "powercohort") -> SparkSession:
    """Build (or reuse) a local session with the settings the package is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster this must be configured (``spark.checkpoint.dir``) and point at
    shared storage.  Only a local-mode session without the setting gets a fresh
    private folder, which is then registered as the session's checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; a machine-local folder is not safe on a cluster"
        )
    root = tempfile.mkdtemp(prefix="powercohort-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), "powercohort", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(spark: SparkSession, name: str) -> str:
    """A stable folder for a named output table under the shared checkpoint folder.

    Unlike :func:`scratch_path` it is the same on every run of a session's
    cluster, so reruns of a job replace their own partitions there.
    """
    return os.path.join(checkpoint_root(spark), "powercohort", "tables", name)


def materialize(df):
    """Store a (small) DataFrame in the shared checkpoint folder and return it with its lineage cut.

    Later actions read the stored rows instead of recomputing the plan, and the
    stored copy survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
