"""Stored tables and the evidence index after increments equal a full rebuild."""

import os

from rows import landed
from tidewatch.operators import correlate
from tidewatch.sources.tables import latest_version, write_version


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(folder):
    return {os.path.join(top, n) for top, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_a_stopped_write_is_never_read(spark, tmp_path):
    base = str(tmp_path / "t")
    write_version(spark.range(40), base)
    # Made up for the test: a newer version of which one file of four had been moved into place.
    spark.range(10).write.parquet(f"{base}/version=29990101T000000000000-half")
    assert latest_version(spark, base).count() == 40
    write_version(spark.range(0), base)
    assert latest_version(spark, base).count() == 0
    assert latest_version(spark, str(tmp_path / "none")) is None


def test_signals_name_what_changed(spark):
    def table(rows):
        return spark.createDataFrame(rows, "correlation_id string, correlation_type string, error_message string, "
                                           "recommendation string")
    old = table([("same", "t", None, "x"), ("same", "t", None, "x"), ("gone", "t", "e", "x"), ("other", "t", "e", "x"),
                 ("fewer", "t", "e", "x"), ("fewer", "t", None, "x")])
    new = table([("same", "t", None, "y"), ("other", "t", None, "x"), ("fewer", "t", "e", "x"), ("fresh", "t", "e", "x")])
    signals = correlate.correlation_signals(old, new)
    assert {r.correlation_id: r.signal for r in signals.collect()} == {
        "gone": "withdrawn", "other": "changed", "fewer": "changed", "fresh": "raised"}
    applied = correlate.apply_signals(old, new, signals).drop("recommendation").distinct()
    assert same(applied, new.drop("recommendation").distinct())


def test_signals_tell_where_a_null_stands(spark):
    columns = "correlation_id string, correlation_type string, pipeline_name string, error_message string"
    old = spark.createDataFrame([("C1", "t", None, "x"), ("C2", "t", "a", None)], columns)
    new = spark.createDataFrame([("C1", "t", "x", None), ("C2", "t", "a", None), ("C2", "t", "a", None)], columns)
    assert [tuple(r) for r in correlate.correlation_signals(old, new).collect()] == [("C1", "t", "changed")]


def test_signals_shuffle_no_whole_rows(spark):
    columns = "correlation_id string, correlation_type string, error_message string"
    rows = spark.createDataFrame([("C1", "t", "x")], columns)
    shuffles = [line for line in correlate.correlation_signals(rows, rows)._jdf.queryExecution().optimizedPlan()
                .toString().splitlines() if "Repartition" in line]
    assert len(shuffles) == 1 and "error_message" not in shuffles[0]
