"""Where jobs keep checkpoints, staged input and output tables.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a job
survives the loss of an executor.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; in local mode a fresh one when none is set.

    On a cluster, executors can't see a folder of the driver's machine, so one must be set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="driftwood-")
        spark.conf.set("spark.checkpoint.dir", root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "driftwood", job, uuid.uuid4().hex)
    return path
