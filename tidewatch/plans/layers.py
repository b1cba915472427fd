"""The derived layers every job starts from, built lazily from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.operators import (cleanse, correlate, detect, documents, incidents, quality,
                                 reliability, reports, staging, summary)
from tidewatch.session import configure, materialize
from tidewatch.sources.feeds import Feeds


class Layers:
    """Staged, flagged, cleaned and gold tables of one folder, as lazy DataFrames.

    Each property is computed once per ``Layers`` object, so a job that needs
    the flagged logs twice shares one logical subtree, which Spark reuses
    through exchange reuse when both branches land in one plan.

    Evidence documents cover the ``correlations_kept`` best correlations and the
    ``hours_kept`` busiest hours; None keeps all.  With ``landed_until`` only rows that
    had landed by then count, as if the job had run at that time.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 fmt: str = "parquet", materialize: bool | None = None,
                 correlations_kept: int | None = 200, hours_kept: int | None = 100,
                 landed_until: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of
        self.materialize = materialize
        self.correlations_kept, self.hours_kept = correlations_kept, hours_kept
        self.feeds = Feeds(spark, root, fmt, landed_until)

    # Staging and model layer.
    @cached_property
    def staged_orders(self) -> DataFrame:
        return staging.stage_orders(self.feeds.order_feed)

    @cached_property
    def staged_logs(self) -> DataFrame:
        return staging.stage_security_logs(self.feeds.security_logs)

    @cached_property
    def staged_admin(self) -> DataFrame:
        return staging.stage_admin_events(self.feeds.admin_events)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return staging.valid_orders(self.staged_orders, self.as_of)

    @cached_property
    def flagged_logs(self) -> DataFrame:
        return staging.flag_security_logs(self.staged_logs, self.as_of)

    @cached_property
    def flagged_admin(self) -> DataFrame:
        return staging.flag_admin_events(self.staged_admin, self.as_of)

    @cached_property
    def quality_flags(self) -> DataFrame:
        return staging.order_quality_flags(self.valid_orders, self.as_of)

    @cached_property
    def alert_events(self) -> DataFrame:
        return staging.security_alert_events(self.flagged_logs, self.as_of)

    @cached_property
    def incident_summary(self) -> DataFrame:
        return summary.hourly_incident_summary(self.flagged_logs, self.as_of)

    # Cleaned silver layer.
    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleanse.clean_orders(self.feeds.order_feed, self.as_of)

    @cached_property
    def clean_logs(self) -> DataFrame:
        return cleanse.clean_security_logs(self.feeds.security_logs, self.as_of)

    @cached_property
    def clean_admin(self) -> DataFrame:
        return cleanse.clean_admin_events(self.feeds.admin_events, self.as_of)

    @cached_property
    def clean_runs(self) -> DataFrame:
        return cleanse.clean_run_logs(self.feeds.pipeline_logs, self.as_of)

    @cached_property
    def shared_runs(self) -> DataFrame:
        """Cleaned runs checkpointed once, for jobs that read them in several
        branches (per-job statistics joined back to runs, checks plus
        freshness, triage of failed runs plus their evidence); otherwise Spark
        repeats the scan and the de-duplication shuffle in every branch."""
        return materialize(self.clean_runs, self.materialize)

    def landed(self) -> dict[str, DataFrame]:
        """The four landed feeds by dataset name."""
        return {"orders": self.feeds.order_feed, "security_logs": self.feeds.security_logs,
                "admin_events": self.feeds.admin_events,
                "pipeline_logs": self.feeds.pipeline_logs}

    # Security results.
    @cached_property
    def alerts(self) -> DataFrame:
        return detect.all_alerts(self.flagged_logs, self.flagged_admin, self.as_of)

    @cached_property
    def correlations(self) -> DataFrame:
        return correlate.all_correlations(self.clean_runs, self.flagged_admin,
                                          self.flagged_logs, self.as_of)

    @cached_property
    def records(self) -> DataFrame:
        return correlate.correlation_records(self.correlations)

    # Reliability results.
    @cached_property
    def order_checks(self) -> DataFrame:
        return quality.order_quality_checks(self.clean_orders)

    @cached_property
    def run_checks(self) -> DataFrame:
        return quality.run_quality_checks(self.shared_runs, self.feeds.order_feed.columns,
                                          self.feeds.pipeline_logs.columns)

    @cached_property
    def check_results(self) -> DataFrame:
        return quality.quality_check_results(self.order_checks, self.run_checks, self.as_of)

    @cached_property
    def scored_runs(self) -> DataFrame:
        return reliability.score_runs(self.shared_runs, self.as_of)

    @cached_property
    def run_incident_rows(self) -> DataFrame:
        return incidents.run_incidents(self.scored_runs, self.as_of)

    @cached_property
    def check_incident_rows(self) -> DataFrame:
        return incidents.check_incidents(self.check_results, self.as_of)

    @cached_property
    def incident_events(self) -> DataFrame:
        return incidents.incident_events(self.run_incident_rows, self.check_incident_rows)

    # Evidence documents.
    @cached_property
    def busiest_hours(self) -> DataFrame:
        return reports.busiest_incident_hours(self.incident_summary, limit=self.hours_kept)

    @cached_property
    def correlation_docs(self) -> DataFrame:
        return documents.correlation_documents(self.records, limit=self.correlations_kept)

    @cached_property
    def alert_docs(self) -> DataFrame:
        return documents.alert_documents(self.alert_events)

    @cached_property
    def incident_docs(self) -> DataFrame:
        return documents.incident_documents(self.busiest_hours)

    @cached_property
    def runbook_docs(self) -> DataFrame:
        return documents.runbook_corpus(self.feeds.playbooks)

    @cached_property
    def evidence_docs(self) -> DataFrame:
        return documents.evidence_documents(self.correlation_docs, self.alert_docs,
                                            self.incident_docs, self.runbook_docs)

    @cached_property
    def chunks(self) -> DataFrame:
        return documents.chunk_documents(self.evidence_docs)

    @cached_property
    def quality_summary(self) -> DataFrame:
        return documents.quality_summary_document(
            self.check_results, reliability.run_failure_rates(self.shared_runs),
            self.incident_events, self.shared_runs, self.as_of)
