"""Scheduled entry points: the daily batch and the model build.

Both write every table under one output folder per ``as_of`` day and read
the written tables back for the next stage, so each stage starts from storage
(lineage cut, shared results) and a stopped run resumes by skipping stages
whose tables are already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import (assertions, cleanse, correlate, detect, documents, governance,
                                 history, incidents, quality, reliability, reports, staging,
                                 summary)
from tidewatch.operators.combine import union_all
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import source_id
from tidewatch.session import work_dir
from tidewatch.sources.bronze import with_lineage
from tidewatch.sources.documents import document_export
from tidewatch.sources.feeds import LANDED_FEEDS
from tidewatch.sources.serving import serving_refresh as refresh_serving
from tidewatch.sources.tables import (count_rows, latest_version, new_version_id, read_if_present,
                                      write_new, write_version)


class Stage:
    """Writes the named tables of one run and remembers what it did.

    Each write is an attempt in a folder of its own.  Once it is complete, a row in
    ``commits`` names it, and only attempts named there are ever read.  A run that
    was stopped is taken up again, if the landed rows are still the same ones;
    after a finished run the next one writes every table anew.
    """

    COMMIT = "run string, name string, attempt string, source string"
    FINISHED = "*"

    def __init__(self, spark: SparkSession, out_root: str, source: str = ""):
        self.spark, self.root, self.source = spark, out_root.rstrip("/"), source
        self.report: list[tuple[str, str]] = []
        self.commits = f"{self.root}/commits"
        found = read_if_present(spark, self.commits)
        rows = [] if found is None else found.collect()  # one for each table of a run
        last = max((r.run for r in rows), default=None)
        own = [r for r in rows if r.run == last and r.source == source]
        resumed = own and not any(r.name == self.FINISHED for r in own)
        self.run = last if resumed else new_version_id()
        self.done = {r.name: r.attempt for r in own} if resumed else {}

    def _commit(self, name: str, attempt: str) -> None:
        row = self.spark.createDataFrame([(self.run, name, attempt, self.source)], self.COMMIT)
        row.coalesce(1).write.mode("append").parquet(self.commits)
        self.done[name] = attempt

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/attempt={self.done[name]}")

    def table(self, stage: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """This run's committed table, written first if there is none."""
        if name not in self.done:
            attempt = new_version_id()
            write_new(build(), f"{self.root}/{name}/attempt={attempt}")
            self._commit(name, attempt)
        self.report.append((stage, name))
        return self._read(name)

    def finish(self) -> None:
        """Mark the run as complete: the next one starts afresh."""
        self._commit(self.FINISHED, "")

    def counts(self) -> DataFrame:
        return union_all([count_rows(self._read(name), stage=stage, table_name=name)
                          for stage, name in self.report])


def landed_state(lay: Layers) -> str:
    """Tells whether rows have landed: each landed feed's row count and newest arrival."""
    return str([tuple(map(str, lay.feeds.table(t).agg(F.count(F.lit(1)), F.max("landed_at")).first()))
                for t, _, _ in LANDED_FEEDS])


def _out(spark: SparkSession, job: str, root: str, as_of: str, out: str | None) -> str:
    """Output folder of one run: per job, input folder and ``as_of`` day."""
    return out or f"{work_dir(spark)}/tidewatch/{job}/{source_id(root)}/{as_of[:10]}"


def full_batch_run(spark: SparkSession, root: str, out: str | None = None,
                   correlations_kept: int | None = 200, hours_kept: int | None = 100) -> DataFrame:
    """Ingest, clean, grade, score, flag, detect, correlate, serve and publish.

    The published evidence covers the ``correlations_kept`` best correlations and the
    ``hours_kept`` busiest hours; None keeps all.
    Returns (stage, table_name, row_count) for every table of the run.
    """
    lay = Layers(spark, root)
    as_of = lay.as_of
    out = _out(spark, "batch", root, as_of, out)
    st = Stage(spark, out, landed_state(lay))
    bronze = {ds: st.table("ingest", f"bronze_{ds}",
                           lambda t=t, ds=ds: with_lineage(lay.feeds.table(t), ds, as_of))
              for t, ds, _ in LANDED_FEEDS}
    orders = st.table("clean", "silver_orders", lambda: cleanse.clean_orders(bronze["orders"],
                                                                             as_of))
    logs = st.table("clean", "silver_security_logs",
                    lambda: cleanse.clean_security_logs(bronze["security_logs"], as_of))
    st.table("clean", "silver_admin_events",
             lambda: cleanse.clean_admin_events(bronze["admin_events"], as_of))
    runs = st.table("clean", "silver_pipeline_logs",
                    lambda: cleanse.clean_run_logs(bronze["pipeline_logs"], as_of))
    st.table("clean", "bad_records_summary", lambda: cleanse.bad_records_summary(bronze, as_of))
    checks = st.table("grade", "check_results", lambda: quality.quality_check_results(
        quality.order_quality_checks(orders),
        quality.run_quality_checks(runs, lay.feeds.order_feed.columns,
                                   lay.feeds.pipeline_logs.columns), as_of))
    scored = st.table("score", "gold_scored_runs", lambda: reliability.score_runs(runs, as_of))
    incident_rows = st.table("score", "incident_events", lambda: incidents.incident_events(
        incidents.run_incidents(scored, as_of), incidents.check_incidents(checks, as_of)))
    flagged = st.table("flag", "model_security_logs", lambda: staging.flag_security_logs(
        staging.stage_security_logs(bronze["security_logs"]), as_of))
    admin = st.table("flag", "model_admin_events", lambda: staging.flag_admin_events(
        staging.stage_admin_events(bronze["admin_events"]), as_of))
    flags = st.table("flag", "gold_data_quality_results", lambda: staging.order_quality_flags(
        staging.valid_orders(staging.stage_orders(bronze["orders"]), as_of), as_of))
    alert_events = st.table("flag", "gold_security_alerts",
                            lambda: staging.security_alert_events(flagged, as_of))
    hourly = st.table("flag", "gold_incident_summary",
                      lambda: summary.hourly_incident_summary(flagged, as_of))
    checked = governance.quarantine_bad_rows(bronze["orders"], as_of)
    accepted, held = governance.split_quarantine(checked)
    st.table("quarantine", "accepted_orders", lambda: accepted)
    st.table("quarantine", "quarantined_orders", lambda: held)
    alerts = st.table("detect", "alerts", lambda: detect.all_alerts(flagged, admin, as_of))
    corr = st.table("correlate", "correlations",
                    lambda: correlate.all_correlations(runs, admin, flagged, as_of))
    missing = assertions.assert_not_null(corr, "confidence_score").limit(1).count()
    if missing:
        raise ValueError("correlation records with a NULL confidence_score")
    refresh_serving({"data_quality_results": flags, "security_alerts": alert_events,
                     "correlations": corr, "incident_summary": hourly}, f"{out}/serving")
    docs = documents.evidence_documents(
        documents.correlation_documents(corr, limit=correlations_kept),
        documents.alert_documents(alert_events),
        documents.incident_documents(reports.busiest_incident_hours(hourly, limit=hours_kept)),
        documents.runbook_corpus(lay.feeds.playbooks))
    summary_doc = documents.quality_summary_document(
        checks, reliability.run_failure_rates(runs), incident_rows, runs, as_of)
    document_export(docs, summary_doc, f"{out}/published", as_of[:10])
    per_rule = corr.groupBy("correlation_type").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("correlate").alias("stage"),
        F.concat(F.lit("correlations:"), "correlation_type").alias("table_name"), "row_count")
    alert_count = alerts.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("detect").alias("stage"), F.lit("alerts:all").alias("table_name"), "row_count")
    st.finish()
    return st.counts().unionByName(per_rule).unionByName(alert_count)


def model_build_run(spark: SparkSession, root: str, out: str | None = None,
                    snapshot_from: str | None = None) -> DataFrame:
    """Staging views, model tables, the declared assertions, then one snapshot merge.

    The assertions have run, and their report is written, before the snapshot
    changes.  Snapshots are versions in the folder ``incident_snapshots`` beside the
    runs' output folders; each run merges into the newest, or into the one in
    ``snapshot_from``, so history grows from day to day.

    Returns (stage, table_name, row_count) for the tables plus one
    ``assert`` row per failing assertion (row_count = its failures).
    """
    lay = Layers(spark, root)
    as_of = lay.as_of
    out = _out(spark, "models", root, as_of, out)
    lay.staged_orders.createOrReplaceTempView("stg_orders")
    lay.staged_logs.createOrReplaceTempView("stg_security_logs")
    lay.staged_admin.createOrReplaceTempView("stg_admin_events")
    st = Stage(spark, out, landed_state(lay))
    valid = st.table("silver", "valid_orders", lambda: spark.table("stg_orders").transform(
        lambda d: staging.valid_orders(d, as_of)))
    flagged = st.table("silver", "flag_security_logs", lambda: staging.flag_security_logs(
        spark.table("stg_security_logs"), as_of))
    admin = st.table("silver", "flag_admin_events", lambda: staging.flag_admin_events(
        spark.table("stg_admin_events"), as_of))
    st.table("gold", "order_quality_flags", lambda: staging.order_quality_flags(valid, as_of))
    alerts = st.table("gold", "security_alert_events",
                      lambda: staging.security_alert_events(flagged, as_of))
    st.table("gold", "hourly_incident_summary",
             lambda: summary.hourly_incident_summary(flagged, as_of))
    records = st.table("gold", "correlation_records", lambda: correlate.correlation_records(
        correlate.all_correlations(lay.clean_runs, admin, flagged, as_of)))
    report = st.table("assert", "assertion_report", lambda: assertions.assertion_report({
        "valid_orders": valid, "flag_security_logs": flagged, "flag_admin_events": admin,
        "security_alert_events": alerts, "correlation_records": records}))
    snapshots = f"{out.rstrip('/').rpartition('/')[0]}/incident_snapshots"
    previous = spark.read.parquet(snapshot_from) if snapshot_from else latest_version(spark, snapshots)
    merged = st.table("snapshot", "incident_status_snapshot", lambda: history.scd2_merge(
        previous, history.landed_snapshot(lay.feeds.security_logs, as_of), as_of))
    write_version(merged, snapshots)
    st.finish()
    failures = report.filter(F.col("failures") > 0).select(
        F.lit("assert").alias("stage"),
        F.concat_ws(".", "model", "column_name", "test").alias("table_name"),
        F.col("failures").alias("row_count"))
    return st.counts().unionByName(failures)
