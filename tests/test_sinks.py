"""Writers: versions instead of deletes, exports read back unchanged, the batch resumes."""

import os

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.incidents import security_incidents
from tidewatch.operators.reports import table_preview
from tidewatch.plans import batch, governance
from tidewatch.plans.layers import Layers
from tidewatch.sources.bronze import bronze_counts, write_bronze
from tidewatch.sources.documents import document_export, document_scan, documents_path, read_documents
from tidewatch.sources.feeds import LANDED_FEEDS
from tidewatch.sources.serving import serving_refresh
from tidewatch.sources.tables import finished_versions, latest_version, publish_table, table_scan


def _latest(spark, base):
    return latest_version(spark, base)


def test_bronze_rerun_publishes_a_new_version(spark, tiny, tmp_path):
    lay = Layers(spark, tiny)
    feeds = {t: lay.feeds.table(t) for t, _, _ in LANDED_FEEDS}
    first = write_bronze(feeds, str(tmp_path))
    second = write_bronze(feeds, str(tmp_path))
    c1 = {r.table_name: r.row_count for r in bronze_counts(spark, first).collect()}
    c2 = {r.table_name: r.row_count for r in bronze_counts(spark, second).collect()}
    assert c1 == c2 and c1["bronze_orders"] == lay.feeds.order_feed.count()
    assert os.path.isdir(first["orders"]) and first["orders"] != second["orders"]
    assert _latest(spark, str(tmp_path / "bronze_orders")).count() == c2["bronze_orders"]
    cols = spark.read.parquet(second["orders"]).columns
    assert {"_dataset_name", "_ingestion_timestamp", "_bronze_load_date", "_source_file"} <= set(cols)


def test_evidence_export_round_trip(spark, tiny, tmp_path):
    lay = Layers(spark, tiny)
    docs = lay.evidence_docs
    report = {r.source: r.doc_count for r in document_export(
        docs, lay.quality_summary, str(tmp_path), "2026-06-01", version="v1").collect()}
    back = read_documents(spark, documents_path(str(tmp_path), "v1")).select(
        "doc_id", "source", "text")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    assert report["quality_summary"] == 1
    assert sum(v for k, v in report.items() if k != "quality_summary") == docs.count()


def test_export_reports_every_source(spark, tiny, tmp_path):
    lay = Layers(spark, tiny)
    docs = lay.runbook_docs.select("doc_id", "source", "text")
    report = {r.source: r.doc_count for r in document_export(
        docs, lay.quality_summary, str(tmp_path), "2026-06-01").collect()}
    assert report == {"correlations": 0, "alerts": 0, "incidents": 0, "runbooks": 8,
                      "quality_summary": 1}


def test_serving_refresh_replaces_tables(spark, tiny, tmp_path):
    lay = Layers(spark, tiny)
    tables = {"security_alerts": lay.alert_events, "incident_summary": lay.incident_summary}
    serving_refresh(tables, str(tmp_path))
    empty = {"security_alerts": lay.alert_events.limit(0),
             "incident_summary": lay.incident_summary}
    counts = {r.table_name: r.row_count for r in serving_refresh(empty, str(tmp_path)).collect()}
    assert counts["security_alerts"] == 0
    assert counts["incident_summary"] == lay.incident_summary.count()
    assert _latest(spark, str(tmp_path / "security_alerts")).count() == 0


def test_publish_table_repoints_the_catalog(spark, tmp_path):
    base = str(tmp_path / "t")
    publish_table(spark.range(5), "tidewatch_test_table", base)
    out = publish_table(spark.range(3), "tidewatch_test_table", base)
    assert out.count() == 3 and table_scan(spark, "tidewatch_test_table").count() == 3
    assert len([d for d in os.listdir(base) if d.startswith("version=")]) == 2


def test_batch_resumes_a_stopped_run_and_replaces_a_finished_one(spark, tiny, tmp_path, monkeypatch):
    out = str(tmp_path / "batch")

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(batch.detect, "all_alerts", stopped)
        with pytest.raises(RuntimeError):
            batch.full_batch_run(spark, tiny, out)
    # Made up for the test: an attempt that stopped while its files were moved into place.
    spark.range(2).write.parquet(f"{out}/alerts/attempt=29990101T000000000000-half")
    attempts = os.listdir(f"{out}/silver_orders")
    first = {r.table_name: r.row_count for r in batch.full_batch_run(spark, tiny, out).collect()}
    assert os.listdir(f"{out}/silver_orders") == attempts
    lay = Layers(spark, tiny)
    assert first["correlations"] == lay.correlations.count()
    assert first["alerts"] == lay.alerts.count()
    assert first["silver_security_logs"] == lay.clean_logs.count()
    assert _latest(spark, f"{out}/serving/correlations").count() == first["correlations"]
    second = {r.table_name: r.row_count for r in batch.full_batch_run(spark, tiny, out).collect()}
    assert first == second and len(os.listdir(f"{out}/silver_orders")) == 2 * len(attempts)


def test_model_builds_keep_one_growing_history(spark, tiny, tmp_path):
    for day in ("a", "b"):
        counts = {r.table_name: r.row_count for r in
                  batch.model_build_run(spark, tiny, str(tmp_path / day)).collect()}
    found = _latest(spark, str(tmp_path / "incident_snapshots"))
    assert found.count() == counts["incident_status_snapshot"] == found.select("event_id").distinct().count()
    assert len(finished_versions(spark, str(tmp_path / "incident_snapshots"))) == 2


def test_an_absent_column_is_seen_and_empties_no_table(spark, tiny, tmp_path):
    for name in ("order_feed", "pipeline_logs", "security_logs", "admin_events"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table.drop("customer_id").write.parquet(str(tmp_path / f"{name}.parquet"))
    lay = Layers(spark, str(tmp_path))
    drift = lay.run_checks.where("check_name = 'schema_drift'").first()
    assert (drift.status, drift.severity) == ("fail", "critical")
    assert lay.clean_orders.count() > 0
    terms = {(r.check, r.column_name): r.status for r in
             governance.validate_contract(spark, str(tmp_path)).where("dataset = 'order_feed' or dataset = 'orders'").collect()}
    assert terms["type", "customer_id"] == "fail" and terms["type", "order_id"] == "pass"


def test_an_alert_keeps_its_incident_id_when_it_grows(spark, tiny):
    lay = Layers(spark, tiny)
    before = security_incidents(lay.alerts, lay.incident_events.limit(0))
    grown = lay.alerts.withColumns({"event_count": F.col("event_count") + 1, "description": F.lit("more"),
                                    "last_seen": F.col("last_seen") + F.expr("interval 1 hour")})
    after = security_incidents(grown, lay.incident_events.limit(0))
    assert {r.event_id for r in before.collect()} == {r.event_id for r in after.collect()}
    assert before.count() == before.select("event_id").distinct().count() > 0


def test_csv_landing_reads_like_parquet(spark, tiny, tmp_path):
    from tidewatch.operators.cleanse import clean_orders
    from tidewatch.sources.feeds import SCHEMAS, Feeds, csv_scan
    lay = Layers(spark, tiny)
    lay.feeds.order_feed.write.option("header", True).csv(str(tmp_path / "order_feed.csv"))
    declared = Feeds(spark, str(tmp_path), fmt="csv").order_feed
    assert declared.schema == SCHEMAS["order_feed"]
    cols = clean_orders(lay.feeds.order_feed).columns
    from_csv = clean_orders(declared).select(cols)
    from_parquet = clean_orders(lay.feeds.order_feed).select(cols)
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0
    inferred = csv_scan(spark, str(tmp_path / "order_feed.csv"))
    assert inferred.count() == lay.feeds.order_feed.count()


def test_a_folder_of_texts_is_read_as_whole_documents(spark, tmp_path):
    texts = {"a.md": "# Title\n\nline two\n", "b.txt": "é", "empty.txt": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = document_scan(spark, str(tmp_path), source="notes").collect()
    # A file without any text has no document.
    assert {r.doc_id: r.text for r in rows if r.text} == {n: t for n, t in texts.items() if t}
    assert {r.source for r in rows} == {"notes"}


def test_preview_shows_the_first_rows_in_order(spark):
    df = spark.createDataFrame([(3, "c"), (None, "z"), (1, "b"), (1, "a")], "n int, s string").repartition(3)
    assert [tuple(r) for r in table_preview(df, ["n", "s"], limit=3).collect()] == [(None, "z"), (1, "a"), (1, "b")]
