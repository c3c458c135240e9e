"""Session settings and shared work folders.

Every job works in UTC: stored timestamps are UTC instants and calendar
days are UTC days unless a step says otherwise.  Work that must survive an
executor loss (materialised deltas, a job's own store) goes to the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
EASTERN = "America/New_York"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job stores.

    It is read from ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a private folder of its own; on a cluster the setting
    is required, because a machine-local folder would not survive the loss
    of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="hoopcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/hoopcast-{label}-{uuid.uuid4().hex[:12]}"
