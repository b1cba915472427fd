"""Investigation jobs over the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import CRITICAL_JOBS
from tidewatch.operators import baselines, cases, correlate, episodes, investigate
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import table_path
from tidewatch.session import materialize
from tidewatch.sources.tables import republished


def login_failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins completing a burst of ten from one address in five minutes."""
    return investigate.login_failure_bursts(Layers(spark, root).clean_logs)


def region_hops(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive events of one user in two regions less than an hour apart."""
    return investigate.region_hops(Layers(spark, root).clean_logs)


def suspicious_exports(spark: SparkSession, root: str) -> DataFrame:
    """Risky exports with the user's permission, login and token events before."""
    lay = Layers(spark, root)
    return investigate.suspicious_exports(lay.feeds.warehouse_exports, lay.clean_admin,
                                          lay.clean_logs, lay.feeds.api_token_events)


def _counts(lay: Layers) -> DataFrame:
    return investigate.evidence_counts(lay.shared_runs, lay.clean_admin,
                                       lay.feeds.api_token_events, lay.flagged_logs)


def failure_evidence_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per failed run, the admin, token and suspicious events of the 30 minutes before."""
    lay = Layers(spark, root)
    return investigate.failure_evidence_timeline(lay.clean_runs, lay.clean_admin,
                                                 lay.feeds.api_token_events, lay.flagged_logs)


def triage_failures(spark: SparkSession, root: str) -> DataFrame:
    """Likely cause, evidence counts and severity of every failed run."""
    lay = Layers(spark, root)
    return investigate.triage_failures(lay.shared_runs, _counts(lay))


def baseline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose records processed lie far from the job's previous 20 runs."""
    return investigate.baseline_anomalies(Layers(spark, root).clean_runs)


def correlate_token_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs paired with that job's token problems in the 30 minutes before."""
    lay = Layers(spark, root)
    return correlate.correlate_token_failure(lay.clean_runs, lay.feeds.api_token_events)


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose duration lies more than three deviations from the job's previous 20 runs."""
    return investigate.baseline_anomalies(Layers(spark, root).clean_runs,
                                          metric="duration_seconds")


def failure_cause_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs per job, likely cause and severity, with how many had nearby evidence."""
    lay = Layers(spark, root)
    return investigate.failure_cause_summary(
        investigate.triage_failures(lay.shared_runs, _counts(lay)))


def job_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each job's outages, from the first failed run to the next that does not fail."""
    return episodes.job_outages(Layers(spark, root).shared_runs)


def change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Failure rates of a job in the day before and after each configuration change."""
    lay = Layers(spark, root)
    return episodes.change_impact(lay.clean_admin, lay.shared_runs)


def attack_chains(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of one user's suspicious events that combine several kinds of attack."""
    return episodes.attack_chains(Layers(spark, root).clean_logs)


def export_user_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Exports far larger than the same user's previous twenty."""
    return baselines.export_user_baseline(Layers(spark, root).feeds.warehouse_exports)


def triage_exports(spark: SparkSession, root: str) -> DataFrame:
    """Severity and findings of every risky or unusually large export."""
    lay = Layers(spark, root)
    exports = lay.feeds.warehouse_exports
    return investigate.triage_exports(exports, baselines.export_user_baseline(exports),
                                      lay.clean_admin, lay.clean_logs, lay.feeds.api_token_events)


def landing_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a feed landed far fewer or more rows than in the day before."""
    return baselines.landing_volume_anomalies(Layers(spark, root).landed())


def shared_token_failures(spark: SparkSession, root: str) -> DataFrame:
    """API tokens that fail in several services within a short time, and those services' failed runs."""
    lay = Layers(spark, root)
    return episodes.shared_token_failures(lay.feeds.api_token_events, lay.clean_runs)


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and order value affected by each outage of a business-critical job."""
    lay = Layers(spark, root)
    runs = materialize(lay.clean_runs.filter(F.col("pipeline_name").isin(list(CRITICAL_JOBS))))
    return episodes.outage_impact(episodes.job_outages(runs), lay.clean_orders, lay.as_of)


def triage_brute_force(spark: SparkSession, root: str) -> DataFrame:
    """Targets, compromised users, regions, failed runs and severity of every brute-force attack."""
    lay = Layers(spark, root)
    return episodes.triage_brute_force(lay.clean_logs, lay.clean_runs)


def incident_cases(spark: SparkSession, root: str) -> DataFrame:
    """Linked failures, changes, token events and security events as cases.

    The table ``incident_case_events`` beside the input's other published tables gives
    each event its case.
    """
    lay = Layers(spark, root)
    links = materialize(cases.case_links(
        correlate.correlate_config_failure(lay.shared_runs, lay.flagged_admin, lay.as_of, match="exact"),
        correlate.correlate_token_failure(lay.shared_runs, lay.feeds.api_token_events),
        correlate.lateral_movement_pairs(lay.flagged_logs)))
    events = republished(cases.case_events(links), table_path(spark, root, "incident_case_events"))
    return cases.incident_cases(links, events)
