"""Governance jobs: ingest audit, assertions, contracts, quarantine, drift and history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import as_timestamp
from tidewatch.operators import assertions, governance, history
from tidewatch.operators.combine import union_all
from tidewatch.plans.layers import Layers
from tidewatch.plans.publish import published, table_path
from tidewatch.session import work_dir
from tidewatch.sources.bronze import bronze_ingest as bronze_report
from tidewatch.sources.bronze import write_bronze
from tidewatch.sources.feeds import LANDED_FEEDS
from tidewatch.sources.tables import write_new, write_version

# Daily runs replayed into the flagged-event history, and the default reads of it.
SNAPSHOT_FIRST_RUN = "2026-05-02"
SNAPSHOT_LAST_RUN = "2026-06-08"
HISTORY_READ_AT = "2026-05-20 00:00:00"
CHANGES_OLD_CUTOFF = "2026-05-20 00:00:00"
CHANGES_NEW_CUTOFF = "2026-05-27 00:00:00"
DRIFT_CUTOFF = "2026-05-16 00:00:00"


def bronze_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish new versions of the four bronze tables and report every landed row.

    The report is read back from the versions just written (default folder:
    under the shared work folder), so its counts are what bronze now holds;
    earlier versions are left in place, never doubled into the new one.
    """
    lay = Layers(spark, root)
    out = out or f"{work_dir(spark)}/tidewatch/bronze"
    paths = write_bronze({t: lay.feeds.table(t) for t, _, _ in LANDED_FEEDS}, out, lay.as_of)
    written = {t: spark.read.parquet(paths[ds]) for t, ds, _ in LANDED_FEEDS}
    return bronze_report(written, lay.as_of)


def assertion_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures and status of the fourteen declared assertions on the model tables."""
    lay = Layers(spark, root)
    return assertions.assertion_report({
        "valid_orders": lay.valid_orders, "flag_security_logs": lay.flagged_logs,
        "flag_admin_events": lay.flagged_admin, "security_alert_events": lay.alert_events,
        "correlation_records": lay.records})


def assert_no_impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Users in several regions whose whole history spans under an hour."""
    return assertions.assert_no_impossible_travel(Layers(spark, root).clean_logs)


def validate_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each landed feed checked against its declared contract."""
    lay = Layers(spark, root)
    return union_all([governance.validate_contract(lay.feeds.table(name), contract, lay.as_of,
                                                   lay.feeds.types(name))
                      for name, contract in governance.FEED_CONTRACTS.items()])


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order with the ordered list of rules it breaks.

    Good rows replace the table ``accepted_orders`` and bad ones ``quarantined_orders``.
    """
    lay = Layers(spark, root)
    checked = governance.quarantine_bad_rows(lay.feeds.order_feed, lay.as_of)
    for name, rows in zip(("accepted_orders", "quarantined_orders"), governance.split_quarantine(checked)):
        write_version(rows, table_path(spark, root, name))
    return checked.select("order_id", "source_file", "landed_at", "failed_rules", "quarantined")


def profile_drift(spark: SparkSession, root: str, cutoff: str = DRIFT_CUTOFF) -> DataFrame:
    """Orders landed from ``cutoff`` on compared with those landed before."""
    orders = Layers(spark, root).feeds.order_feed
    before = F.col("landed_at") < as_timestamp(cutoff)
    return governance.profile_drift(orders.filter(before), orders.filter(~before))


def daily_cutoffs(first: str = SNAPSHOT_FIRST_RUN, last: str = SNAPSHOT_LAST_RUN) -> list[str]:
    """Midnights from ``first`` to ``last`` (inclusive) as time texts."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [f"{start + timedelta(days=i)} 00:00:00" for i in range((end - start).days + 1)]


def replay_snapshot_runs(logs: DataFrame, cutoffs: list[str], out_root: str) -> DataFrame:
    """Merge the daily runs in order; each run's history goes to its own folder.

    Writing every run and reading it back cuts the lineage, so the plan of the
    last run is as small as the first, and no run overwrites the folder it
    reads.
    """
    spark = logs.sparkSession
    hist = None
    for cutoff in cutoffs:
        merged = history.scd2_merge(hist, history.landed_snapshot(logs, cutoff), cutoff)
        path = f"{out_root.rstrip('/')}/run={cutoff[:10]}"
        hist = spark.read.parquet(write_new(merged, path))
    return hist


@published
def incident_status_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of flagged events after the daily runs of May and early June.

    Computed in one pass (:func:`history.replay_daily_runs`); the nightly job
    that merges one run into the stored snapshot is
    :func:`tidewatch.plans.batch.model_build_run`, and
    :func:`replay_snapshot_runs` re-merges run by run.
    """
    return _history(spark, root)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return history.replay_daily_runs(Layers(spark, root).feeds.security_logs, SNAPSHOT_FIRST_RUN,
                                     SNAPSHOT_LAST_RUN)


def history_as_of(spark: SparkSession, root: str, ts: str = HISTORY_READ_AT) -> DataFrame:
    """The flagged-event history as it stood at ``ts``."""
    return history.history_as_of(_history(spark, root), ts)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flagged events inserted, updated or deleted between two landing cutoffs."""
    logs = Layers(spark, root).feeds.security_logs
    return history.snapshot_changes(history.landed_snapshot(logs, CHANGES_OLD_CUTOFF),
                                    history.landed_snapshot(logs, CHANGES_NEW_CUTOFF))
