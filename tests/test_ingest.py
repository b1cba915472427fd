"""Continuous ingest of landed security events.  All events are made up for the tests."""

import datetime as dt

from pyspark.sql import GroupedData

from rows import landed
from tidewatch.streaming import jobs

NOON = dt.datetime(2026, 5, 10, 12)


def test_ingest_keeps_the_first_arrival_without_a_call_per_id(spark, tmp_path, monkeypatch):
    def refused(*_, **__):
        raise AssertionError("a Python call for each event id")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refused)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")

    def land_and_run(rows):
        landed(spark, "security_logs", [
            {"event_id": i, "landed_at": NOON + dt.timedelta(hours=h), "source_file": f, "region": region}
            for i, h, f, region in rows]).repartition(3).write.mode("append").parquet(landing)
        jobs.ingest_security_logs(spark, landing, bronze, str(tmp_path / "checkpoint"))
        return sorted((r.event_id or "", r.source_file, r.region) for r in jobs.read_bronze_security_logs(spark, bronze).collect())

    first = [("", "f1", "n"), ("", "f1", "n"), ("A", "f1", "a"), ("B", "f1", "b"), ("C", "f3", "c")]
    assert land_and_run([("A", 2, "f2", "late"), ("A", 1, "f1", "a"), ("B", 1, "f2", "late"), ("B", 1, "f1", "b"),
                         ("C", 3, "f3", "c"), ("C", 3, "f3", "c"), (None, 1, "f1", "n"), (None, 1, "f1", "n")]) == first
    # After a restart, known ids stay away even if the copy bears an earlier time.
    assert land_and_run([("A", 0, "f0", "again"), ("D", 5, "f5", "d"), (None, 5, "f5", "n")]) == sorted(
        [*first, ("D", "f5", "d"), ("", "f5", "n")])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
