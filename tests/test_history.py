"""Type-2 history laws, and the one-pass replay equals run-by-run merging."""

import datetime as dt

from pyspark.sql import functions as F

from rows import landed
from tidewatch.operators import history
from tidewatch.plans.governance import daily_cutoffs, replay_snapshot_runs


def _logs(spark):
    # Made-up events: one changes label on a corrected re-send, one vanishes, one arrives late.
    return landed(spark, "security_logs", [
        {"event_id": "E1", "event_type": "login_failure", "user_email": "u",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 2, 11)},
        {"event_id": "E1", "event_type": "brute_force", "user_email": "u",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 4, 11),
         "source_file": "landing/x/2026-05-04/x_1100_c000.csv"},
        {"event_id": "E1", "event_type": "brute_force", "user_email": "u2",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 5, 11),
         "source_file": "landing/x/2026-05-05/x_1100_c000.csv"},
        {"event_id": "E2", "event_type": "privilege_escalation", "user_email": "v",
         "event_time": "2026-05-03 00:00:00", "landed_at": dt.datetime(2026, 5, 3)},
        {"event_id": "E3", "event_type": "impossible_travel", "user_email": "w",
         "event_time": "2026-05-06 00:00:00", "landed_at": dt.datetime(2026, 5, 3)},
        {"event_id": "E4", "event_type": "brute_force", "user_email": "x",
         "event_time": "2027-01-01 00:00:00", "landed_at": dt.datetime(2026, 5, 3)},
    ])


def test_replay_equals_merging_each_run(spark, tmp_path):
    logs = _logs(spark)
    merged = replay_snapshot_runs(logs, daily_cutoffs("2026-05-02", "2026-05-08"), str(tmp_path))
    replay = history.replay_daily_runs(logs, "2026-05-02", "2026-05-08")
    assert merged.exceptAll(replay).count() == 0 and replay.exceptAll(merged).count() == 0
    rows = {(r.event_id, r.valid_from.day): r for r in replay.collect()}
    # E1 opens on the 3rd, changes flag on the 5th (untracked user change on the 6th is ignored).
    assert set(rows) == {("E1", 3), ("E1", 5), ("E2", 3), ("E3", 6)}
    assert rows[("E1", 3)].valid_to.day == 5 and rows[("E1", 5)].valid_to is None
    assert rows[("E1", 5)].user_email == "u"


def test_merge_laws(spark):
    logs = _logs(spark)
    src = history.landed_snapshot(logs, "2026-05-06 00:00:00")
    once = history.scd2_merge(None, src, "2026-05-06 00:00:00")
    again = history.scd2_merge(once, src, "2026-05-06 00:00:00")
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert once.filter(F.col("valid_to").isNull()).groupBy("event_id").count().filter(
        "count > 1").count() == 0
    at = history.history_as_of(once, "2026-05-07 00:00:00")
    assert at.count() == at.select("event_id").distinct().count()


def test_snapshot_changes(spark):
    logs = _logs(spark)
    old = history.landed_snapshot(logs, "2026-05-03 12:00:00")
    new = history.landed_snapshot(logs, "2026-05-06 12:00:00")
    got = {r.event_id: r.change_type for r in history.snapshot_changes(old, new).collect()}
    assert got == {"E1": "updated", "E3": "inserted"}


def test_replayed_versions_never_overlap(spark, tiny):
    from tidewatch.plans.layers import Layers
    logs = Layers(spark, tiny).feeds.security_logs
    hist = history.replay_daily_runs(logs, "2026-05-02", "2026-06-08")
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(b, (F.col("a.event_id") == F.col("b.event_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0
    assert hist.filter(F.col("valid_to").isNull()).groupBy("event_id").count().filter(
        "count > 1").count() == 0


def test_replay_breaks_ties_like_each_run(spark, tmp_path):
    # Made-up copies of one id landed in the same file at the same time with different labels.
    logs = landed(spark, "security_logs", [
        {"event_id": "T1", "event_type": "brute_force", "user_email": "u",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 2, 11)},
        {"event_id": "T1", "event_type": "api_token_rotation", "user_email": "u",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 2, 11)},
        {"event_id": "T1", "event_type": "impossible_travel", "user_email": "a",
         "event_time": "2026-05-02 10:00:00", "landed_at": dt.datetime(2026, 5, 4, 11)},
    ])
    merged = replay_snapshot_runs(logs, daily_cutoffs("2026-05-02", "2026-05-06"), str(tmp_path))
    replay = history.replay_daily_runs(logs, "2026-05-02", "2026-05-06")
    assert merged.exceptAll(replay).count() == 0 and replay.exceptAll(merged).count() == 0
    assert replay.count() == 2
