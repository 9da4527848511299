"""Where jobs keep intermediate and output tables.

Jobs that write (extracts, collections, indexes, stream checkpoints) need a
folder every executor can reach. That is the cluster's
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local-mode session with no checkpoint folder gets a fresh one of its
own, because there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "trendlens writes its tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="trendlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
