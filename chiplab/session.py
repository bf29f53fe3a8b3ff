"""Session helpers: building a session and finding the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion),
# UTC timestamps, and Arrow for the pandas UDFs on pixel bytes. Arrow batches
# hold 256 chips, so a batch of production chips (4 x 256 x 256 bytes) stays
# near 64 MB in a Python worker instead of 2.5 GB at the default 10000 rows.
DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "chiplab.output.dir"


def build_session(master: str | None = None, app_name: str = "chiplab", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as the cluster names it.

    Uses ``chiplab.output.dir`` when set, else the session's checkpoint folder.
    Only a local-mode session (tests, a laptop) may fall back to a fresh
    temporary folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir or chiplab.output.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="chiplab-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/chiplab-out/{name}-{uuid.uuid4().hex[:12]}"
