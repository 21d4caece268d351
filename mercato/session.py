"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Time zone is pinned so that timestamp_ntz to
# date conversions and formatted dates never depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_ROOT_KEY = "mercato.output.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs expect."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    Jobs cut long lineages and keep restartable state there, so it must be
    storage every executor sees.  It is read from the session and never
    invented here.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)."
        )
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write report files and tables by default.

    The session setting ``mercato.output.root`` wins; otherwise a folder
    beside the checkpoint data on the same shared storage is used.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir adds a per-application folder; keep outputs beside it
    # so reruns of a job in a new application find their earlier results.
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return parent + "/mercato-output"


def fresh_location(base: str) -> str:
    """A new, never used folder name under ``base`` for write-then-switch."""
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
