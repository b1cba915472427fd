"""Listings for the dashboard and API: filtered, totally ordered, top-k.

Every ``orderBy().limit()`` here plans as ``TakeOrderedAndProject``: each task
keeps its own best ``limit`` rows and only those reach the final merge, so a
listing never sorts or moves the whole table.  Sort keys end with a unique
column so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TIMELINE = 500


def _eq_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def latest_alerts(alert_events: DataFrame, event_type: str | None = None,
                  limit: int = 100) -> DataFrame:
    """The most recent alert events, optionally of one type."""
    return (_eq_filter(alert_events, "event_type", event_type)
            .orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(limit))


def top_correlations(records: DataFrame, correlation_type: str | None = None,
                     limit: int = 100) -> DataFrame:
    """The highest-confidence correlations, optionally of one type."""
    return (_eq_filter(records, "correlation_type", correlation_type)
            .orderBy(F.col("confidence_score").desc(), F.col("correlation_id").asc(),
                     F.col("security_event_at").asc()).limit(limit))


def recent_incident_hours(summary: DataFrame, limit: int = 100) -> DataFrame:
    """The most recent hourly summaries."""
    return summary.orderBy(F.col("incident_hour").desc(),
                           F.col("region").asc_nulls_first()).limit(limit)


def latest_quality_flags(flags: DataFrame, quality_flag: str | None = None,
                         limit: int = 100) -> DataFrame:
    """The latest order quality flags, optionally of one flag value."""
    return (_eq_filter(flags, "quality_flag", quality_flag)
            .orderBy(F.col("checked_at").desc(), F.col("order_id").asc(),
                     F.col("created_at").asc()).limit(limit))


def recent_questions(history: DataFrame, limit: int = 20) -> DataFrame:
    """The most recently asked questions with their answers."""
    return history.orderBy(F.col("asked_at").desc(), F.col("question_id").asc()).limit(limit)


def busiest_incident_hours(summary: DataFrame, above: int = 5,
                           limit: int | None = 100) -> DataFrame:
    """Hour-and-region summaries with more than ``above`` events: the ``limit`` busiest
    in order, or all, unordered, if it is None."""
    busy = summary.filter(F.col("total_events") > above)
    if limit is None:
        return busy
    return busy.orderBy(F.col("total_events").desc(), F.col("incident_hour").desc(),
                        F.col("region").asc_nulls_first()).limit(limit)


FILTER_COLUMNS = ("correlation_id", "correlation_type", "pipeline_name", "error_message",
                  "security_event_type", "involved_user", "time_diff_minutes",
                  "confidence_score", "recommendation")


def filter_correlations(records: DataFrame, correlation_type: str | None = None,
                        min_confidence: float = 0.8) -> DataFrame:
    """Correlations of an optional type at or above a confidence, nine display columns."""
    kept = _eq_filter(records, "correlation_type", correlation_type)
    return kept.filter(F.col("confidence_score") >= min_confidence).select(*FILTER_COLUMNS)


def alert_listing(alert_events: DataFrame, event_type: str | None = None) -> DataFrame:
    """Alert events with minute-precision time text and a readable type label."""
    label = F.initcap(F.lower(F.regexp_replace("event_type", "_", " ")))
    return _eq_filter(alert_events, "event_type", event_type).select(
        "event_id", "event_type", "user_email", "region",
        F.date_format("event_time", "yyyy-MM-dd HH:mm").alias("event_time"),
        "source_ip", label.alias("type_label"))


def incident_timeline(alert_events: DataFrame, records: DataFrame, limit: int = 50,
                      time_col: str = "correlated_at") -> DataFrame:
    """Newest-first mix of recent alert events and top correlations, cut to ``limit``."""
    limit = min(limit, MAX_TIMELINE)
    alerts = latest_alerts(alert_events, limit=limit).select(
        F.col("event_time"), F.lit("security_alert").alias("event_type"),
        F.format_string("%s alert for %s", F.col("event_type"), F.col("user_email"))
        .alias("description"),
        F.when(F.col("is_escalation") | F.col("is_brute_force"), "high")
        .otherwise("medium").alias("severity"),
        F.lit("security_alerts").alias("source"))
    corr = top_correlations(records, limit=limit).select(
        F.col(time_col).alias("event_time"), F.lit("correlation").alias("event_type"),
        F.format_string("%s correlation with confidence %s", F.col("correlation_type"),
                        F.col("confidence_score").cast("string")).alias("description"),
        F.when(F.col("confidence_score") > 0.8, "high").otherwise("medium").alias("severity"),
        F.lit("correlations").alias("source"))
    return (alerts.unionByName(corr)
            .orderBy(F.col("event_time").desc(), F.col("source").asc(),
                     F.col("description").asc()).limit(limit))


def table_preview(df: DataFrame, order_by: list[str], limit: int = 10) -> DataFrame:
    """The first ``limit`` rows of a table in the given order (a per-task top-k merge)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(limit)
