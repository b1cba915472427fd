"""Serving refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.layers import Layers
from tidewatch.session import work_dir
from tidewatch.sources.serving import serving_refresh as refresh


def serving_refresh(spark: SparkSession, root: str, target: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the four serving tables with current gold results and count them.

    ``target`` is the serving database's JDBC URL, or a folder of Parquet
    serving tables (default: under the shared work folder).
    """
    lay = Layers(spark, root)
    target = target or f"{work_dir(spark)}/tidewatch/serving"
    return refresh({"data_quality_results": lay.quality_flags,
                    "security_alerts": lay.alert_events, "correlations": lay.records,
                    "incident_summary": lay.incident_summary}, target, jdbc_properties)
