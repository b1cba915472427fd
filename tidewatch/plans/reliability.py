"""Data reliability jobs: graded checks, run statistics, scores and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import check_history as history
from tidewatch.operators import incidents, reliability
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import published


def order_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Five graded checks of the cleaned orders."""
    return Layers(spark, root).order_checks


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Five graded checks of the cleaned job runs."""
    return Layers(spark, root).run_checks


@published
def quality_check_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten-row check table with details, ids and run time."""
    return Layers(spark, root).check_results


@published
def score_runs(spark: SparkSession, root: str) -> DataFrame:
    """Reliability score and penalty flags of every cleaned run."""
    return Layers(spark, root).scored_runs


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per job: averages, approximate 90th-percentile duration, total and failed runs."""
    return reliability.run_stats(Layers(spark, root).clean_runs)


def run_stats_exact(spark: SparkSession, root: str) -> DataFrame:
    """Per job: averages, exact 90th-percentile duration, total and failed runs."""
    return reliability.run_stats(Layers(spark, root).clean_runs, exact=True)


def run_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per job: latest run start and hours behind the newest run of any job."""
    return reliability.run_freshness(Layers(spark, root).clean_runs)


def run_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per job: total runs, failed runs and failure rate, highest first."""
    return reliability.run_failure_rates(Layers(spark, root).clean_runs)


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job and status: runs, mean score, slow and anomalous runs."""
    return reliability.run_status_summary(Layers(spark, root).scored_runs)


def run_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One incident per failed or warning run, with JSON evidence."""
    return Layers(spark, root).run_incident_rows


def check_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One incident per failed or warned check, with JSON evidence."""
    return Layers(spark, root).check_incident_rows


@published
def incident_events(spark: SparkSession, root: str) -> DataFrame:
    """The data reliability incident diary: run and check incidents."""
    return Layers(spark, root).incident_events


def security_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The incident diary with the security alerts added."""
    lay = Layers(spark, root)
    return incidents.security_incidents(lay.alerts, lay.incident_events, lay.as_of)


def incident_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Incident counts by source, type and severity, most frequent first."""
    return incidents.incident_type_summary(Layers(spark, root).incident_events)


@published
def check_history(spark: SparkSession, root: str, first: str = "2026-05-02 00:00:00",
                  last: str = "2026-06-08 00:00:00") -> DataFrame:
    """The ten reliability checks at every midnight, with when each got worse or better."""
    feeds = Layers(spark, root).feeds
    return history.check_history(feeds.order_feed, feeds.pipeline_logs, first, last)
