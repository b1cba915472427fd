"""Dashboard and API results: listings, timelines, headline figures and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import metrics, reports
from tidewatch.plans.layers import Layers
from tidewatch.sources.feeds import SCHEMAS


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recent served alert events."""
    return reports.latest_alerts(Layers(spark, root).alert_events)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-confidence correlations."""
    return reports.top_correlations(Layers(spark, root).records)


def recent_incident_hours(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most recent hourly summaries."""
    return reports.recent_incident_hours(Layers(spark, root).incident_summary)


def latest_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """The latest 100 order quality flags."""
    return reports.latest_quality_flags(Layers(spark, root).quality_flags)


def recent_questions(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recently asked questions with their answers."""
    return reports.recent_questions(Layers(spark, root).feeds.query_history)


def filter_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations with confidence of at least 0.8, in display columns."""
    return reports.filter_correlations(Layers(spark, root).records)


def alert_listing(spark: SparkSession, root: str) -> DataFrame:
    """Alert events with minute-precision time text and a readable type label."""
    return reports.alert_listing(Layers(spark, root).alert_events)


def busiest_incident_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hour-and-region summaries with more than five events, busiest first."""
    return Layers(spark, root).busiest_hours


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Newest-first mix of recent alerts and top correlations (50 rows)."""
    lay = Layers(spark, root)
    return reports.incident_timeline(lay.alert_events, lay.records)


def alert_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total served alert events and the count with each suspicious flag."""
    return metrics.alert_metrics(Layers(spark, root).alert_events)


def correlation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total, high-confidence and per-type counts and mean confidence."""
    return metrics.correlation_metrics(Layers(spark, root).correlations)


def quality_flag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Total flagged orders and counts per quality flag."""
    return metrics.quality_flag_metrics(Layers(spark, root).quality_flags)


def alert_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert event frequencies by event type and by region."""
    return metrics.alert_value_counts(Layers(spark, root).alert_events)


def timeline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct types and high-severity events of the timeline."""
    lay = Layers(spark, root)
    return metrics.timeline_metrics(reports.incident_timeline(lay.alert_events, lay.records))


#: Tables that the search index derives from the operational ones.
SEARCH_INDEX = ("evidence_chunks", "question_vectors")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every operational table."""
    lay = Layers(spark, root)
    return metrics.table_row_counts({name: lay.feeds.table(name) for name in SCHEMAS if name not in SEARCH_INDEX})


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed: rows, first and last landing time, landed files."""
    return metrics.ingestion_audit(Layers(spark, root).landed())


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness grade of each landed feed against its warn and error ages."""
    lay = Layers(spark, root)
    return metrics.source_freshness(lay.landed(), lay.as_of)
