"""Bucketed windows equal brute-force answers, including across bucket edges."""

import datetime as dt
import random

from rows import landed
from tidewatch.operators import cleanse, investigate

AS_OF = "2026-06-01 00:00:00"
BASE = dt.datetime(2026, 5, 10, 23, 50)


def _logs(spark, rows):
    return cleanse.clean_security_logs(landed(spark, "security_logs", rows), AS_OF)


def _random_events(seed, n=300):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append({"event_id": f"E{i:04d}", "user_email": rnd.choice(["u1", "u2", "svc"]),
                    "source_ip": rnd.choice(["10.0.0.1", "10.0.0.2"]),
                    "region": rnd.choice(["us-east-1", "eu-west-1"]),
                    "event_type": rnd.choice(["login_failure"] * 4 + ["login_success"]),
                    "event_time": (BASE + dt.timedelta(seconds=rnd.randint(0, 7200))).isoformat(
                        sep=" ")})
    return out


def test_login_failure_bursts_equal_brute_force(spark):
    rows = _random_events(1)
    got = {r.event_id: (r.failures_in_window, r.followed_by_success) for r in
           investigate.login_failure_bursts(_logs(spark, rows), n=5, within=300,
                                            bucket_seconds=600).collect()}
    parsed = [(r["event_id"], r["source_ip"], r["event_type"],
               dt.datetime.fromisoformat(r["event_time"])) for r in rows]
    want = {}
    for eid, ip, kind, ts in parsed:
        if kind != "login_failure":
            continue
        n = sum(1 for _, ip2, k2, t2 in parsed if ip2 == ip and k2 == "login_failure"
                and 0 <= (ts - t2).total_seconds() <= 300)
        ok = any(ip2 == ip and k2 == "login_success" and 0 < (t2 - ts).total_seconds() <= 300
                 for _, ip2, k2, t2 in parsed)
        if n >= 5:
            want[eid] = (n, ok)
    assert got == want


def test_region_hops_equal_brute_force(spark):
    rows = _random_events(2, 200)
    got = {(r.from_event_id, r.to_event_id, r.gap_seconds) for r in investigate.region_hops(
        _logs(spark, rows), within=1800, bucket_seconds=3600).collect()}
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_email"], []).append(
            (dt.datetime.fromisoformat(r["event_time"]), r["event_id"], r["region"]))
    want = set()
    for evs in by_user.values():
        evs.sort()
        for a, b in zip(evs, evs[1:]):
            gap = (b[0] - a[0]).total_seconds()
            if a[2] != b[2] and gap < 1800:
                want.add((a[1], b[1], int(gap)))
    assert got == want


def test_region_hops_of_odd_rows(spark):
    at = lambda *rows: [{"event_id": i, "user_email": u, "source_ip": "10.0.0.1", "region": r, "event_type": "login_success",
                         "event_time": f"2026-05-10 {t}"} for i, u, r, t in rows]
    rows = at(("A", "u", "r1", "10:00:00"), ("B", "u", None, "10:01:00"), ("C", "u", "r2", "10:59:59"),
              ("D", "u", "r1", "11:59:59"), ("E", "u", "r1", "12:00:01"), ("F", "u", "r2", "12:00:01"),
              ("F", "u", "r2", "12:00:01"), ("G", None, "r1", "12:00:02"), ("H", "v", "r1", "12:00:02"),
              ("I", "u", "r2", "12:09:59"), ("J", "u", "r1", "12:10:00"), ("K", "u", "r2", "25:00:00"))
    hops = investigate.region_hops(_logs(spark, rows))
    assert sorted((r.from_event_id, r.to_event_id, r.gap_seconds) for r in hops.collect()) == [
        ("A", "C", 3599), ("E", "F", 0), ("I", "J", 1)]
    assert investigate.region_hops(_logs(spark, rows[:1])).isEmpty()


def test_region_hops_of_a_busy_user_equal_brute_force(spark):
    # Events run on past midnight, where a day's first one follows the last of the day before.
    rows = [r | {"user_email": "svc"} for r in _random_events(4, 900)]
    events = sorted((r["event_time"], r["event_id"], r["region"]) for r in rows)
    want = {(a[1], b[1]) for a, b in zip(events, events[1:]) if a[2] != b[2]}
    for seconds in (20, 600):
        hops = investigate.region_hops(_logs(spark, rows), bucket_seconds=seconds)
        assert {(r.from_event_id, r.to_event_id) for r in hops.collect()} == want


def test_region_hops_shuffle_events_once_for_each_order(spark, tmp_path):
    _logs(spark, _random_events(5, 20)).write.parquet(f"{tmp_path}/logs")
    plan = investigate.region_hops(spark.read.parquet(f"{tmp_path}/logs"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_baseline_anomalies_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        value = rnd.randint(900, 1100) if rnd.random() > 0.05 else rnd.randint(0, 50000)
        rows.append({"run_id": f"R{i:04d}", "pipeline_name": rnd.choice(["a", "b"]),
                     "status": "success", "records_processed": value if i % 17 else None,
                     "start_time": (BASE + dt.timedelta(minutes=rnd.randint(0, 5000))).isoformat(
                         sep=" ")})
    runs = cleanse.clean_run_logs(landed(spark, "pipeline_logs", rows), AS_OF)
    got = {r.run_id: round(r.z_score, 6) for r in investigate.baseline_anomalies(
        runs, block_rows=37).collect()}
    import statistics
    want = {}
    for job in ("a", "b"):
        mine = sorted((r["start_time"], r["run_id"], r["records_processed"]) for r in rows
                      if r["pipeline_name"] == job)
        for i, (_, rid, v) in enumerate(mine):
            base = [x[2] for x in mine[max(0, i - 20):i] if x[2] is not None]
            if v is None or len(base) < 5:
                continue
            sd = statistics.stdev(base)
            mean = statistics.mean(base)
            if sd > 0 and abs(v - mean) > 3 * sd:
                want[rid] = round((v - mean) / sd, 6)
    assert got == want


def test_evidence_is_counted_within_half_an_hour(spark):
    # Made up for the test: one failed run at noon, events around the edges of its window.
    noon = dt.datetime(2026, 5, 2, 12)

    def at(*seconds):
        return [noon - dt.timedelta(seconds=s) for s in seconds]

    runs = spark.createDataFrame([("R", "job", "failed", noon), ("OK", "job", "success", noon)],
                                 "run_id string, pipeline_name string, status string, start_time timestamp")
    admin = spark.createDataFrame(
        [("a", t, "x", "u", job) for job in ("job", "other", None) for t in at(-1, 0, 1800, 1800, 1801)],
        "admin_event_id string, event_time timestamp, action string, admin_user string, target_service string")
    tokens = spark.createDataFrame(
        [("t", str(t), "x", "u", "job") for t in at(5, 4000)],
        "token_event_id string, event_time string, event_type string, user_email string, service_name string")
    flags = investigate.SECURITY_FLAG_COLUMNS
    flagged = spark.createDataFrame(
        [("s", t, "x", "u", *[on] * len(flags)) for on in (True, False) for t in at(7, 8, -8)],
        "event_id string, event_time timestamp, event_type string, user_email string, "
        + ", ".join(f"{c} boolean" for c in flags))
    counts = investigate.evidence_counts(runs, admin, tokens, flagged)
    assert [tuple(r) for r in counts.collect()] == [("R", 3, 1, 2)]


def test_trailing_counts_sum_each_row_once(spark):
    import re

    from tidewatch.operators.windows import trailing_counts
    points = spark.range(5).selectExpr("'a' key", "timestamp_seconds(id * 10) time")
    counts = trailing_counts(points, "key", "time", {"n": points}, within=20)
    assert sorted(r.n for r in counts.collect()) == [1, 2, 3, 3, 3]
    # A frame that slides is summed anew for every row; one that only grows is not.
    frames = re.findall(r"RangeFrame, ([^,]+),", counts._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}


def test_failure_evidence_is_numbered_before_it_meets_the_runs(spark):
    # Made up for the test: runs of two jobs and one without a name, events all around them.
    rnd = random.Random(9)
    when = lambda: BASE + dt.timedelta(seconds=rnd.randint(0, 9000) // 60 * 60)
    runs = [(f"R{i}", rnd.choice(["a", "b", None]), "failed", when()) for i in range(40)]
    admin = [(f"A{i}", when(), "x", "u", rnd.choice(["a", "b", "c", None])) for i in range(150)]
    tokens = [(f"T{i}", str(when()), "x", "u", rnd.choice(["a", "b"])) for i in range(100)]
    alerts = [(f"S{i}", when(), "x", "u") for i in range(150)]
    flags = investigate.SECURITY_FLAG_COLUMNS
    got = investigate.failure_evidence_timeline(
        spark.createDataFrame(runs, "run_id string, pipeline_name string, status string, start_time timestamp"),
        spark.createDataFrame(admin, "admin_event_id string, event_time timestamp, action string, admin_user string, target_service string"),
        spark.createDataFrame(tokens, "token_event_id string, event_time string, event_type string, user_email string, service_name string"),
        spark.createDataFrame([(*a, *[True] * len(flags)) for a in alerts], "event_id string, event_time timestamp, event_type string, user_email string, "
                              + ", ".join(f"{c} boolean" for c in flags)))
    events = ([("admin", e, t, job) for e, t, _, _, job in admin] + [("security", e, t, "") for e, t, _, _ in alerts]
              + [("token", e, dt.datetime.fromisoformat(t), job) for e, t, _, _, job in tokens])
    want = set()
    for run, job, _, start in runs:
        seen = sorted((t, source, e) for source, e, t, of in events
                      if (source == "security" or job and of == job) and 0 <= (start - t).total_seconds() <= 1800)
        want |= {(run, seq, source, e, int((start - t).total_seconds())) for seq, (t, source, e) in enumerate(seen, 1)}
    rows = got.collect()
    assert {(r.run_id, r.seq, r.source, r.event_id, r.seconds_before) for r in rows} == want and len(rows) == len(want)
    # Nothing is sorted or numbered after the join that makes the pairs.
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
