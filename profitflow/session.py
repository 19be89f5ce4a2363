"""Session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (bad casts raise unless a
# try_* function is used), UTC dates, and adaptive execution so that joins of
# lookups that turn out small are broadcast at run time, skewed partitions
# are split and tiny shuffle partitions are coalesced.
JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "profitflow", **extra: str) -> SparkSession:
    """A session with ``JOB_SETTINGS`` applied; ``extra`` settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-changeable ``JOB_SETTINGS`` to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` and make sure checkpoints have a folder."""
    return ensure_checkpoint_dir(apply_job_settings(spark))


def ensure_checkpoint_dir(spark: SparkSession) -> SparkSession:
    """Make sure checkpoints have a folder; other settings stay as they are.

    The folder is the session's ``spark.checkpoint.dir``.  Only when none is
    configured and Spark runs in local mode (tests, a laptop) is a fresh
    temporary folder used; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
            import tempfile

            shared = tempfile.mkdtemp(prefix="profitflow-checkpoints-")
        sc.setCheckpointDir(shared)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it.  It must be
    set by whoever runs the job; a machine-local folder would not survive the
    loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")
