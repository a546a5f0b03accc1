"""Session settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings every job assumes.
# * All chain timestamps are UTC; dates and hours are cut in UTC.
# * Joins are broadcast only on sizes measured at run time: planning-time estimates are
#   switched off (an unnested array can be far larger than its estimate) and adaptive
#   execution converts a join to a broadcast once a side's shuffle output is known to fit.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the session settings: UTC time zone and measured-size broadcasts only."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staged tables: the session's checkpoint directory.

    Jobs that persist tables or cut lineage write below it.  The folder must be set by
    the cluster (``spark.checkpoint.dir``) or by the caller; it is never invented here.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that persist tables"
        )
    return path.rstrip("/")
