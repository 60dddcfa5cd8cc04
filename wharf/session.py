"""Session-level helpers: the shared scratch folder and run identifiers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Stage tables of one-off runs, stream checkpoints and quarantine output
    live below it. On a cluster the setting must be present (every executor
    has to reach the folder). A checkpoint folder set on the SparkContext at
    run time counts as well. Only a local-mode session without either gets a
    fresh folder of its own, registered as the context's checkpoint folder
    (the setting itself cannot change once the session runs).
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_token() -> str:
    """Short unique token that keeps the names of one run apart from others."""
    return uuid.uuid4().hex[:10]
