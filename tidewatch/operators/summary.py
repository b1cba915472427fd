"""Hourly security incident summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp

SUMMARY_COUNTS = (
    ("brute_force_count", "is_brute_force"),
    ("escalation_count", "is_escalation"),
    ("impossible_travel_count", "is_impossible_travel"),
    ("large_export_count", "is_large_export"),
)


def summary_aggregates():
    """All-event count plus one count per suspicious flag of the hourly summary."""
    return [F.count(F.lit(1)).alias("total_events")] + [
        F.count_if(F.col(flag)).alias(name) for name, flag in SUMMARY_COUNTS]


def hourly_incident_summary(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Events per hour and region: all of them and those with each of four flags."""
    return (flagged.groupBy(F.date_trunc("hour", "event_time").alias("incident_hour"), "region")
            .agg(*summary_aggregates())
            .withColumn("summary_generated_at", as_timestamp(as_of)))
