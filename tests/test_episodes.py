"""Outages, change impact, attack chains, baselines and export triage on hand-built rows.

All users, ids and events are made up for the tests.
"""

import datetime as dt
import random

from rows import landed
from tidewatch.operators import baselines, cleanse, episodes, investigate

AS_OF = "2026-06-01 00:00:00"
DAY = dt.datetime(2026, 5, 10)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def _runs(spark, rows):
    """Cleaned runs from (run_id, job, start in seconds, status, error)."""
    names = ("run_id", "pipeline_name", "start_time", "status", "error_message")
    return cleanse.clean_run_logs(landed(spark, "pipeline_logs", [
        dict(zip(names, (r, job, str(at(t)), status, error)), end_time=str(at(t + 60)))
        for r, job, t, status, error in rows]), AS_OF)


def test_job_outages_end_at_the_next_run_that_does_not_fail(spark):
    day = 86400
    runs = _runs(spark, [
        ("R1", "bronze-job", 0, "success", None), ("R2", "bronze-job", 100, "failed", "b"),
        ("R3", "bronze-job", day + 100, "failed", "a"), ("R4", "bronze-job", day + 200, "warning", None),
        ("R5", "bronze-job", day + 300, "failed", None), ("R6", "silver-job", 150, "failed", "a")])
    got = {r.first_run_id: (r.started_at, r.failed_runs, r.errors, r.recovered_at, r.outage_seconds)
           for r in episodes.job_outages(runs).collect()}
    assert got == {"R2": (at(100), 2, ["a", "b"], at(day + 200), day + 100),
                   "R5": (at(day + 300), 1, [], None, None),
                   "R6": (at(150), 1, ["a"], None, None)}


def test_change_impact_counts_a_run_at_the_change_as_after(spark):
    runs = _runs(spark, [("R0", "bronze-job", 899, "failed", None), ("R1", "bronze-job", 900, "failed", None),
                         ("R2", "bronze-job", 999, "success", None), ("R3", "bronze-job", 1000, "failed", None),
                         ("R4", "bronze-job", 1099, "failed", None), ("R5", "bronze-job", 1100, "success", None),
                         ("R6", "silver-job", 1000, "failed", None)])
    admin = cleanse.clean_admin_events(landed(spark, "admin_events", [
        {"admin_event_id": i, "admin_user": "a", "action": action, "target_service": job, "event_time": str(at(1000))}
        for i, action, job in (("A1", "config_changed", "bronze-job"), ("A2", "config_changed", "silver-job"),
                               ("A3", "secret_rotated", "bronze-job"))]), AS_OF)
    [row] = episodes.change_impact(admin, runs, within=100).collect()
    assert (row.admin_event_id, row.runs_before, row.failed_before, row.runs_after, row.failed_after,
            row.rate_change) == ("A1", 2, 1, 2, 2, 0.5)


def test_attack_chains_split_at_the_gap_and_count_near_pairs(spark):
    events = [("u@x", 0, "large_data_export", "r2"), ("U@x", 7199, "impossible_travel", "r1"),
              ("u@x", 7199, "brute_force", None), ("u@x", 7200, "impossible_travel", "r1"),
              ("u@x", 14400, "brute_force", "r1"), ("v@x", 5, "brute_force", "r1"),
              ("v@x", 6, "brute_force", "r1"), (None, 5, "brute_force", "r1"), (None, 6, "impossible_travel", "r1")]
    logs = cleanse.clean_security_logs(landed(spark, "security_logs", [
        {"event_id": f"E{i}", "user_email": user, "event_time": str(at(t)), "event_type": kind, "region": region,
         "source_ip": "10.0.0.1"}
        for i, (user, t, kind, region) in enumerate(events)]), AS_OF)
    [row] = episodes.attack_chains(logs).collect()
    assert row.asDict() == {
        "user_email": "u@x", "started_at": at(0), "ended_at": at(7200), "event_count": 4,
        "stages": ["large_data_export", "brute_force", "impossible_travel"], "regions": ["r1", "r2"],
        "exfiltration_pairs": 1}


def _exports(spark, rows):
    """Exports from (export_id, user, seconds, rows, dataset, destination)."""
    names = ("export_id", "user_email", "export_time", "rows_exported", "dataset_name", "destination")
    return landed(spark, "warehouse_exports", [
        dict(zip(names, (i, user, str(at(t)), *rest)), export_type="scheduled_report", status="success",
             risk_level="low", file_size_mb=1.0) for i, user, t, *rest in rows])


def test_export_baseline_and_triage(spark):
    usual = [(f"X{i}", "u@corp.example", i * 60, 100 + i % 2, "orders_curated", "s3_export_bucket") for i in range(6)]
    exports = _exports(spark, [*usual, ("X6", "u@corp.example", 600, 900, "orders_curated", "s3_export_bucket"),
                               ("X7", "u@corp.example", 700, 1, "orders_curated", "s3_export_bucket"),
                               ("X8", None, 600, 9000, "orders_curated", "s3_export_bucket")])
    unusual = baselines.export_user_baseline(exports)
    [row] = unusual.collect()
    assert (row.export_id, row.measure, row.value, row.baseline_mean) == ("X6", "rows", 900.0, 100.5)
    assert abs(row.baseline_stddev - 0.3 ** 0.5) < 1e-9

    admin = cleanse.clean_admin_events(landed(spark, "admin_events", [
        {"admin_event_id": "A1", "admin_user": "u@corp.example", "action": "permission_added",
         "target_service": "dashboard", "event_time": str(at(500))}]), AS_OF)
    logs = cleanse.clean_security_logs(landed(spark, "security_logs", []), AS_OF)
    tokens = landed(spark, "api_token_events", [])
    got = {r.export_id: (r.findings, r.severity)
           for r in investigate.triage_exports(exports, unusual, admin, logs, tokens).collect()}
    assert got["X6"] == (["suspicious_activity", "unusual_volume"], "critical")
    assert "X0" not in got


def test_landing_volume_counts_silent_hours(spark):
    def feed(hours):
        return spark.createDataFrame([(at(3600 * h + 5),) for h in hours], "landed_at timestamp")

    got = baselines.landing_volume_anomalies(
        {"orders": feed([0, 1, 2, 3, 5]), "admin_events": feed([4, 5, 6, 7, 7]), "empty": feed([])}, lookback=3)
    assert sorted((r.dataset_name, r.landing_hour, r.records, r.change) for r in got.collect()) == [
        ("admin_events", at(3600 * 7), 2, "surge"), ("orders", at(3600 * 4), 0, "drop")]


def test_outage_impact_counts_orders_before_recovery(spark):
    outages = spark.createDataFrame(
        [("R1", "orders-pipeline", at(100), at(5000)), ("R2", "payments-pipeline", at(4999), None),
         ("R3", "orders-pipeline", at(90000), at(90000))],
        "first_run_id string, pipeline_name string, started_at timestamp, recovered_at timestamp")
    orders = spark.createDataFrame(
        [("c1", "USD", 2.0, at(100), True), ("c1", "USD", 3.0, at(4999), None), (None, "USD", 1.0, at(200), False),
         ("c2", "EUR", 4.0, at(5000), True), ("c3", "USD", 9.0, at(99), True), ("c4", "XXX", 9.0, at(300), True),
         ("c5", "USD", -1.0, at(300), True), ("c6", "USD", float("inf"), at(300), True),
         ("c7", "USD", float("nan"), at(300), True), ("c8", "INR", 5.0, at(9000), True)],
        "customer_id string, currency string, amount double, created_at timestamp, is_priority_order boolean")
    got = {(r.first_run_id, r.currency): (r.recovered_at, r.orders, r.priority_orders, r.customers, r.amount)
           for r in episodes.outage_impact(outages, orders, as_of=str(at(9000))).collect()}
    assert got == {("R1", "USD"): (at(5000), 3, 1, 1, 6.0), ("R2", "USD"): (None, 1, 0, 1, 3.0),
                   ("R2", "EUR"): (None, 1, 1, 1, 4.0)}


def _attacks(events, failed, n, within, after):
    """Brute-force attacks of (address, second, kind, user, region) events, one by one."""
    out = {}
    for ip in {e[0] for e in events if e[0]}:
        own = sorted((e for e in events if e[0] == ip), key=lambda e: e[1])
        series = []
        for e in (e for e in own if e[2] in ("login_failure", "brute_force")):
            if series and e[1] - series[-1][-1][1] <= within:
                series[-1].append(e)
            else:
                series.append([e])
        for s in series:
            if any(sum(a[1] <= b[1] <= a[1] + within for b in s) >= n for a in s):
                start, end = s[0][1], s[-1][1]
                inside = {e[3].strip().lower() for e in own
                          if e[2] == "login_success" and e[3] and start < e[1] <= end + after}
                out[ip, at(start)] = (at(end), len(s), sorted({e[3].strip().lower() for e in s if e[3]}), sorted(inside),
                                      sorted({e[4] for e in own if e[4]}), sum(start <= f <= end + after for f in failed),
                                      "critical" if inside else "high")
    return out


def test_brute_force_triage_equals_one_by_one(spark):
    rng = random.Random(3)
    kinds = ["login_failure"] * 5 + ["brute_force", "login_success", "api_call"]
    events = [(rng.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", None]), rng.choice([0, 3000, 86000]) + rng.randrange(900),
               rng.choice(kinds), rng.choice(["a@x", " A@x ", "b@x", None]), rng.choice(["r1", "r2", None]))
              for _ in range(160)]
    failed = [rng.randrange(90000) for _ in range(60)] + [3000] * 3
    logs = spark.createDataFrame([(ip, at(t), *rest) for ip, t, *rest in events],
                                 "source_ip string, event_time timestamp, event_type string, user_email string, region string")
    runs = spark.createDataFrame([("failed", at(t)) for t in failed] + [("success", at(5))],
                                 "status string, start_time timestamp")
    want = _attacks(events, failed, 4, 60, 500)
    got = {(r.source_ip, r.started_at): tuple(r)[2:]
           for r in episodes.triage_brute_force(logs, runs, n=4, within=60, after=500).collect()}
    assert got == want
    assert {w[-1] for w in want.values()} == {"critical", "high"}
