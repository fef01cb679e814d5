"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution for skew and
# partition sizing, Arrow for the few pandas-backed steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Category levels become column names and must stay distinct as written, also
    # when two differ only in case.
    "spark.sql.caseSensitive": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardsignal", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.caseSensitive"):
        if spark.conf.get(key, None) != SESSION_SETTINGS[key]:
            spark.conf.set(key, SESSION_SETTINGS[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it.  The setting is
    read from the session; a missing setting is an error, because a machine-local
    fallback would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
