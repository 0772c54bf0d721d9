"""Session settings the warehouse jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: one clock (UTC), failing casts (ANSI), adaptive
# execution for runtime broadcast decisions, partition coalescing and skewed
# join splitting, and tables stored by day written without sorting them first.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "sparkelt") -> SparkSession:
    """A session for local runs and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs checkpoint and write their tables.

    It is the cluster's ``spark.checkpoint.dir``, which also becomes the
    context's checkpoint folder.  Only a local session without that setting
    gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sparkelt-")
    sc.setCheckpointDir(root)
    return root
