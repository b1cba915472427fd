"""Session helpers: UTC time, adaptive execution and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    All feed times are UTC wall-clock text, so the session time zone must be
    UTC for parsing and formatting to agree with the data.  Adaptive execution
    re-plans joins from runtime sizes, coalesces small shuffle partitions and
    splits skewed join partitions, which the band joins depend on when one
    time bucket is hot.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` as configured, so a restarted
    application finds the tables of the one before.  The folder that Spark derives
    from it ends in a new id each time, and is used only where a program set the
    folder itself.  The jobs never pick a machine-local folder themselves.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return found.rstrip("/")


def can_checkpoint(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder (reliable checkpoints are possible)."""
    sc = spark.sparkContext
    return bool(sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def materialize(df, enabled: bool | None = None):
    """``df`` checkpointed to the cluster's checkpoint folder when enabled.

    By default it is enabled when the session has a checkpoint folder; without
    one the plan is returned unchanged (same rows, lineage not cut).
    """
    if enabled is None:
        enabled = can_checkpoint(df.sparkSession)
    return df.checkpoint(eager=True) if enabled else df
