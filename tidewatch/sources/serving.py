"""Serving tables: full replacement of the tables the dashboard and API read.

With a JDBC URL the database tables are truncated and reloaded through
Spark's JDBC writer, in parallel from the executors; otherwise each table is
published as a new Parquet version under a serving folder (older versions are
left in place).  Either way an empty input empties its table and counts are
read back after the load.  A JDBC reload spans several
transactions (one per task), so readers can see a partial load; point
readers at the table only after the returned counts are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.combine import union_all
from tidewatch.sources.tables import new_version_id, write_version

SERVING_TABLES = ("data_quality_results", "security_alerts", "correlations", "incident_summary")


def serving_refresh(tables: dict[str, DataFrame], target: str,
                    jdbc_properties: dict[str, str] | None = None,
                    write_partitions: int | None = None) -> DataFrame:
    """Replace each serving table with its DataFrame and return (table_name, row_count).

    ``target`` is a ``jdbc:`` URL or a folder for Parquet serving tables.
    ``write_partitions`` caps concurrent database connections.
    """
    spark = next(iter(tables.values())).sparkSession
    version = new_version_id()
    counts = []
    for name, df in tables.items():
        out = df.coalesce(write_partitions) if write_partitions else df
        if target.startswith("jdbc:"):
            props = dict(jdbc_properties or {})
            out.write.mode("overwrite").option("truncate", "true").jdbc(
                target, name, properties=props)
            back = spark.read.jdbc(target, name, properties=props)
        else:
            path = write_version(out, f"{target.rstrip('/')}/{name}", version=version)
            back = spark.read.parquet(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return union_all(counts)
