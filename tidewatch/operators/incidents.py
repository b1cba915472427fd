"""The shared incident diary: run incidents, check incidents and security alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp

INCIDENT_COLUMNS = ("event_id", "event_time", "source", "event_type", "entity", "severity",
                    "description", "evidence", "created_at")


def run_incidents(scored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One incident per failed or warning run, with JSON evidence of the run."""
    failed = F.col("status") == "failed"
    runs = scored.filter(F.col("status").isin("failed", "warning"))
    event_type = F.when(failed, F.concat(F.lit("pipeline_"), "error_message")).otherwise(
        F.lit("pipeline_warning"))
    severity = (F.when(F.col("is_schema_drift"), "critical").when(failed, "high")
                .otherwise("medium"))
    description = F.when(failed & F.col("error_message").isNull(), F.lit(None)).otherwise(
        F.format_string("Job %s ended with status %s (error %s) after %s seconds, %s records",
                        F.col("pipeline_name"), F.col("status"),
                        F.coalesce(F.col("error_message"), F.lit("none")),
                        F.col("duration_seconds"), F.col("records_processed")))
    evidence = F.to_json(F.struct(
        "run_id", "pipeline_name", "status", "start_time", "end_time", "duration_seconds",
        "records_processed", "error_message", "trigger_type", "is_slow",
        "is_row_count_anomaly", "reliability_score"))
    return runs.select(
        F.concat(F.lit("RUN_INCIDENT_"), "run_id").alias("event_id"),
        F.col("start_time").alias("event_time"), F.lit("data_reliability").alias("source"),
        event_type.alias("event_type"), F.col("pipeline_name").alias("entity"),
        severity.alias("severity"), description.alias("description"),
        evidence.alias("evidence"), as_timestamp(as_of).alias("created_at"), "run_id")


def check_incidents(results: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One incident per failed or warned check, with JSON evidence of the check."""
    evidence = F.to_json(F.struct("check_name", "dataset_name", "status", "observed_value",
                                  "threshold", "bad_record_count"))
    event_id = F.concat(F.lit("CHECK_INCIDENT_"), F.md5(F.concat_ws(
        "|", F.col("dataset_name"), F.col("check_name"), F.lit(as_of))))
    return results.filter(F.col("status").isin("fail", "warn")).select(
        event_id.alias("event_id"), F.col("run_timestamp").alias("event_time"),
        F.lit("data_reliability").alias("source"), F.col("check_name").alias("event_type"),
        F.col("dataset_name").alias("entity"), "severity",
        F.col("details").alias("description"), evidence.alias("evidence"),
        as_timestamp(as_of).alias("created_at"))


def incident_events(run_incident_rows: DataFrame, check_incident_rows: DataFrame) -> DataFrame:
    """The data reliability incident diary: run and check incidents."""
    return run_incident_rows.select(*INCIDENT_COLUMNS).unionByName(
        check_incident_rows.select(*INCIDENT_COLUMNS))


def security_incidents(alerts: DataFrame, incidents: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The incident diary with one added row per security alert."""
    evidence = F.to_json(F.struct("alert_id", "event_count", "first_seen", "last_seen",
                                  "region", "confidence_score"))
    # Only what names the alert: its counts and times grow as events arrive.
    key = F.to_json(F.struct("alert_type", "alert_id", "user_email", "region"))
    rows = alerts.select(
        F.concat(F.lit("ALERT_INCIDENT_"), F.md5(key)).alias("event_id"),
        F.col("last_seen").alias("event_time"), F.lit("security").alias("source"),
        F.col("alert_type").alias("event_type"), F.col("user_email").alias("entity"),
        "severity", "description", evidence.alias("evidence"),
        as_timestamp(as_of).alias("created_at"))
    return incidents.select(*INCIDENT_COLUMNS).unionByName(rows)


def incident_type_summary(incidents: DataFrame) -> DataFrame:
    """Incident count per source, event type and severity, most frequent first."""
    return (incidents.groupBy("source", "event_type", "severity")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.col("event_count").desc(), "source", "event_type", "severity"))
