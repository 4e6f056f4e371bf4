"""Session settings and shared working folders.

All jobs format and parse zone-less times as UTC, so they pin the session time zone.
Jobs that must materialise intermediate results (to fix row positions or to cut
lineage) or write output tables use folders under the cluster's checkpoint directory
(``spark.checkpoint.dir``), which is shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make Spark read and render zone-less times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    It is read from the session. Only a local-mode session without one gets a fresh
    temporary folder; a cluster session must name shared storage in
    ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; the jobs keep intermediate "
            "tables and their output there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/playtally-work/{name}-{uuid.uuid4().hex[:12]}"
