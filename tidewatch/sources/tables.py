"""Publishing tables without deleting anything.

Every write goes to a new folder (``version=<id>`` or ``attempt=<id>``) with
``errorifexists``, so earlier output is never removed: a table is replaced by
publishing a newer version and pointing the catalog (or the reader) at it.
Version ids start with the UTC write time, so they sort by age.  A version counts
once a row in the small table ``_finished`` beside it names it, so one whose write was
stopped is never read, and readers list no other version's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_last_ns = 0


def new_version_id() -> str:
    """A fresh folder id that sorts by creation time (microseconds, UTC)."""
    global _last_ns
    now = max(time.time_ns(), _last_ns + 1000)
    _last_ns = now
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000))
    return f"{stamp}{(now // 1000) % 1_000_000:06d}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path``, which must not exist yet; returns ``path``."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_version(df: DataFrame, base: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = (), version: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``base``; returns the folder."""
    version = version or new_version_id()
    path = write_new(df, f"{base.rstrip('/')}/version={version}", fmt, partition_by)
    finish_version(df.sparkSession, base, version)
    return path


def finish_version(spark: SparkSession, base: str, version: str) -> None:
    """Record that ``version`` under ``base`` is complete."""
    row = spark.range(1).select(F.lit(version).alias("version"))
    row.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/_finished")


def finished_versions(spark: SparkSession, base: str) -> list[str]:
    """The complete versions under ``base``, oldest first."""
    found = read_if_present(spark, f"{base.rstrip('/')}/_finished")
    return [] if found is None else sorted(r.version for r in found.distinct().collect())


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The committed data at ``path``, or None when nothing has been committed there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def publish_table(df: DataFrame, name: str, base: str, fmt: str = "parquet") -> DataFrame:
    """Publish ``df`` as a new version of catalog table ``name``, stored under ``base``.

    The catalog entry is created or pointed at the new version; older versions
    stay where they are.  Returns the published table.
    """
    spark = df.sparkSession
    path = write_version(df, base, fmt)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; a missing table raises with its name."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"required table {name!r} does not exist")
    return spark.table(name)


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the labels as literal columns and ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


def latest_version(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version written by :func:`write_version` under ``base``."""
    versions = finished_versions(spark, base)
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/version={versions[-1]}") if versions else None


def republished(df: DataFrame, base: str) -> DataFrame:
    """``df`` published as the newest version under ``base``, read back from there."""
    write_version(df, base)
    return latest_version(df.sparkSession, base)
