"""Session settings, table locations and the shared work folder.

Every job in this package is a plain DataFrame plan; the settings below are
the ones the plans rely on (UTC session time, adaptive execution so that
small aggregated sides are broadcast only after their measured size is
known, and skew splitting for hot files and seconds).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every plan assumes.  Adaptive execution re-plans joins from the
# measured size of a finished shuffle stage: an aggregated side below the
# adaptive broadcast threshold becomes a broadcast join, a larger one stays
# a sort-merge join whose skewed partitions are split.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object that repeats a key keeps the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "logwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for k, v in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the plans depend on (all are runtime options)."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's `spark.checkpoint.dir`.  Only a local session without
    that setting gets a fresh scratch folder, recorded back into the session
    so that every later job of the run shares it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="logwatch-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return os.path.join(work_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
