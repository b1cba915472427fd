"""Security jobs: model tables, alert rules, correlation rules and the hourly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import correlate, detect
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import published


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed orders (no cleaning), rows without an id dropped."""
    return Layers(spark, root).staged_orders


def stage_security_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed security events, rows without an id dropped."""
    return Layers(spark, root).staged_logs


def stage_admin_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed admin events, rows without an id dropped."""
    return Layers(spark, root).staged_admin


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with a plausible time, accepted currency and positive amount."""
    return Layers(spark, root).valid_orders


def flag_security_logs(spark: SparkSession, root: str) -> DataFrame:
    """Plausibly timed security events with the five suspicious flags."""
    return Layers(spark, root).flagged_logs


def flag_admin_events(spark: SparkSession, root: str) -> DataFrame:
    """Plausibly timed admin events with change, escalation and deletion flags."""
    return Layers(spark, root).flagged_admin


@published
def order_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Quality flag of every valid order."""
    return Layers(spark, root).quality_flags


@published
def security_alert_events(spark: SparkSession, root: str) -> DataFrame:
    """The served alert-event table: flagged events with at least one flag."""
    return Layers(spark, root).alert_events


@published
def hourly_incident_summary(spark: SparkSession, root: str) -> DataFrame:
    """Security events per hour and region, with four flag counts."""
    return Layers(spark, root).incident_summary


def detect_brute_force(spark: SparkSession, root: str) -> DataFrame:
    """Brute-force alerts per user and region."""
    lay = Layers(spark, root)
    return detect.detect_brute_force(lay.flagged_logs, lay.as_of)


def detect_impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Impossible-travel alerts per user."""
    lay = Layers(spark, root)
    return detect.detect_impossible_travel(lay.flagged_logs, lay.as_of)


def detect_privilege_escalation(spark: SparkSession, root: str) -> DataFrame:
    """Privilege-escalation alerts per user and region."""
    lay = Layers(spark, root)
    return detect.detect_privilege_escalation(lay.flagged_logs, lay.as_of)


def detect_large_export(spark: SparkSession, root: str) -> DataFrame:
    """Large-export alerts per user and region."""
    lay = Layers(spark, root)
    return detect.detect_large_export(lay.flagged_logs, lay.as_of)


def detect_config_change(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious config-change alerts per administrator, service and region."""
    lay = Layers(spark, root)
    return detect.detect_config_change(lay.flagged_admin, lay.as_of)


@published
def all_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table: all five rules."""
    return Layers(spark, root).alerts


def correlate_config_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs linked to config changes in the 30 minutes before (loose service match)."""
    lay = Layers(spark, root)
    return correlate.correlate_config_failure(lay.clean_runs, lay.flagged_admin, lay.as_of)


def correlate_config_failure_exact(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs linked to config changes of the same job in the 30 minutes before."""
    lay = Layers(spark, root)
    return correlate.correlate_config_failure(lay.clean_runs, lay.flagged_admin, lay.as_of,
                                              match="exact")


def correlate_lateral_movement(spark: SparkSession, root: str) -> DataFrame:
    """Escalations followed by a token rotation of the same user within ten minutes."""
    lay = Layers(spark, root)
    return correlate.correlate_lateral_movement(lay.flagged_logs, lay.as_of)


def correlate_exfiltration(spark: SparkSession, root: str) -> DataFrame:
    """Large exports within two hours of impossible travel, any users."""
    lay = Layers(spark, root)
    return correlate.correlate_exfiltration(lay.flagged_logs, lay.as_of)


def correlate_user_exfiltration(spark: SparkSession, root: str) -> DataFrame:
    """Large exports within two hours of the same user's impossible travel."""
    lay = Layers(spark, root)
    return correlate.correlate_exfiltration(lay.flagged_logs, lay.as_of, same_user=True)


def correlate_brute_force_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs paired with brute-force events in the hour before."""
    lay = Layers(spark, root)
    return correlate.correlate_brute_force_failure(lay.clean_runs, lay.flagged_logs, lay.as_of)


def correlate_token_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs paired with that job's token problems in the 30 minutes before."""
    lay = Layers(spark, root)
    return correlate.correlate_token_failure(lay.clean_runs, lay.feeds.api_token_events)


@published
def all_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The correlations table: config-change, lateral-movement and exfiltration rules."""
    return Layers(spark, root).correlations


@published
def correlation_records(spark: SparkSession, root: str) -> DataFrame:
    """The served fourteen-column correlation records."""
    return correlate.correlation_records(Layers(spark, root).correlations)


def correlation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and highest confidence per correlation type."""
    return correlate.correlation_summary(Layers(spark, root).correlations)
