"""Labelled events of the security stream.  All events are made up for the tests."""

from rows import landed
from tidewatch.config import DEFAULT_AS_OF
from tidewatch.operators import staging
from tidewatch.streaming import jobs
from tidewatch.streaming.sinks import file_sink

LABEL = "impossible_travel"


def test_one_label_is_picked_before_times_are_parsed(spark, tmp_path, capsys):
    jobs._flagged_stream(spark, str(tmp_path), DEFAULT_AS_OF, 50, LABEL).explain()
    condition = next(line for line in capsys.readouterr().out.splitlines() if "Filter" in line)
    assert -1 < condition.find(f"= {LABEL}") < condition.find("RLIKE")


def test_one_label_has_the_rows_of_the_batch_table(spark, tmp_path):
    rows = [("A", LABEL, "2026-05-10 12:00:00", "u"), ("A", LABEL, "2026-05-10 12:00:00", "u"),
            ("B", LABEL, "2026-02-30 12:00:00", "u"), ("C", LABEL, None, "u"), ("D", LABEL, "2026-05-10T12:00:00", None),
            (None, LABEL, "2026-05-10 12:00:00", "u"), ("E", None, "2026-05-10 12:00:00", "u"),
            ("F", LABEL.upper(), "2026-05-10 12:00:00", "u"), ("G", "login_failure", "2026-05-10 12:00:00", "u")]
    names = ("event_id", "event_type", "event_time", "user_email")
    logs = landed(spark, "security_logs", [dict(zip(names, row)) for row in rows])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    logs.write.parquet(landing)
    jobs._run(file_sink(jobs._flagged_stream(spark, landing, DEFAULT_AS_OF, 50, LABEL), out, str(tmp_path / "checkpoint")))
    got = spark.read.parquet(out)
    want = staging.flag_security_logs(staging.stage_security_logs(logs), DEFAULT_AS_OF).filter(f"event_type = '{LABEL}'")
    assert sorted(r.event_id for r in got.collect()) == ["A", "A", "D"]
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
