"""Bronze ingest: landed feeds kept as landed, plus lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_of_date, as_timestamp
from tidewatch.operators.combine import union_all
from tidewatch.sources.feeds import LANDED_FEEDS
from tidewatch.sources.tables import count_rows, new_version_id, write_version


def with_lineage(df: DataFrame, dataset: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All landed columns unchanged plus dataset name, ingestion time, load date and file."""
    return df.withColumns({
        "_dataset_name": F.lit(dataset),
        "_ingestion_timestamp": as_timestamp(as_of),
        "_bronze_load_date": as_of_date(as_of),
        "_source_file": F.col("source_file"),
    })


def bronze_ingest(feeds: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every landed row of every feed with its lineage (the ingest report).

    ``feeds`` maps the landed table name (order_feed, security_logs,
    admin_events, pipeline_logs) to its DataFrame.
    """
    parts = []
    for table, dataset, key in LANDED_FEEDS:
        df = feeds[table]
        if "_dataset_name" not in df.columns:
            df = with_lineage(df, dataset, as_of)
        parts.append(df.select(
            F.col("_dataset_name").alias("dataset_name"),
            F.col(key).cast("string").alias("record_key"), "source_file", "landed_at",
            F.col("_ingestion_timestamp").alias("ingestion_timestamp"),
            F.col("_bronze_load_date").alias("bronze_load_date")))
    return union_all(parts)


def write_bronze(feeds: dict[str, DataFrame], out_root: str, as_of: str = DEFAULT_AS_OF,
                 version: str | None = None) -> dict[str, str]:
    """Write a new version of one bronze table per feed under ``out_root``.

    Returns dataset name -> folder of the version written.  Re-running writes
    another version beside the old one, so tables never double and nothing is
    deleted; readers take the newest version.
    """
    version = version or new_version_id()
    return {dataset: write_version(with_lineage(feeds[table], dataset, as_of),
                                   f"{out_root.rstrip('/')}/bronze_{dataset}", version=version)
            for table, dataset, _ in LANDED_FEEDS}


def bronze_counts(spark, paths: dict[str, str]) -> DataFrame:
    """Row count of each written bronze table, read back from storage."""
    return union_all([count_rows(spark.read.parquet(p), table_name=f"bronze_{d}")
                      for d, p in paths.items()])
