"""Edge cases of the cleaning, model, correlation, scoring and grading rules."""

import datetime as dt

from pyspark.sql import functions as F

from rows import landed
from tidewatch.operators import (cleanse, correlate, detect, quality, reliability, staging,
                                 summary)
from tidewatch.operators.cleanse import normalize_columns

AS_OF = "2026-06-01 00:00:00"


def t(s):
    return dt.datetime.fromisoformat(s)


def test_time_text_rules(spark):
    df = landed(spark, "security_logs", [
        {"event_id": "E1", "event_time": "2026-05-02 10:00:00"},
        {"event_id": "E2", "event_time": " 2026-05-02T10:00:00 "},
        {"event_id": "E3", "event_time": "2026-13-45 25:61:00"},
        {"event_id": "E4", "event_time": "05/14/2026 10:22"},
        {"event_id": "E5", "event_time": ""},
        {"event_id": "E6", "event_time": None},
        {"event_id": "E7", "event_time": "2026-02-30 00:00:00"},
        {"event_id": "E8", "event_time": "2026-05-02 10:00:00 "},
    ])
    got = {r.event_id: r.event_time for r in staging.stage_security_logs(df).collect()}
    assert got["E1"] == got["E2"] == t("2026-05-02 10:00:00")
    assert all(got[k] is None for k in ("E3", "E4", "E5", "E6", "E7", "E8"))


def test_flags_are_false_not_null(spark):
    df = landed(spark, "security_logs", [
        {"event_id": "E1", "event_type": None, "event_time": "2026-05-02 10:00:00"},
        {"event_id": "E2", "event_type": "Brute_Force", "event_time": "2026-05-02 10:00:00"},
        {"event_id": "E3", "event_type": "brute_force", "event_time": "2019-12-31 23:59:59"},
        {"event_id": "E4", "event_type": "brute_force", "event_time": "2026-06-01 00:00:00"},
    ])
    got = {r.event_id: r.is_brute_force
           for r in staging.flag_security_logs(staging.stage_security_logs(df), AS_OF).collect()}
    assert got == {"E1": False, "E2": False, "E4": True}


def test_order_quality_flag_boundaries(spark):
    df = landed(spark, "order_feed", [
        {"order_id": f"O{i}", "amount": a, "currency": "USD", "created_at": "2026-05-02 10:00:00"}
        for i, a in enumerate([0.0, 10000.0, 10000.01, 5.0])])
    flags = staging.order_quality_flags(staging.stage_orders(df), AS_OF)
    got = {r.order_id: r.quality_flag for r in flags.collect()}
    assert got == {"O0": "negative_amount", "O1": "ok", "O2": "suspicious_amount", "O3": "ok"}
    # valid_orders removes the non-positive amount before flagging.
    valid = staging.valid_orders(staging.stage_orders(df), AS_OF)
    assert sorted(r.order_id for r in valid.collect()) == ["O1", "O2", "O3"]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1,)], "` Order-ID ` int")
    assert normalize_columns(df).columns == ["order_id"]


def test_cleaning_keeps_latest_copy_and_counts_rules(spark):
    df = landed(spark, "security_logs", [
        {"event_id": "E1", "user_email": "a@corp.example", "source_ip": "10.0.0.1",
         "event_type": " Login_Success ", "region": "US-EAST-1 ", "success": "TRUE",
         "event_time": "2026-05-02 10:00:00", "landed_at": t("2026-05-02 11:00:00")},
        {"event_id": "E1", "user_email": "a@corp.example", "source_ip": "10.0.0.1",
         "event_type": "login_failure", "region": "us-east-1", "success": "false",
         "event_time": "2026-05-02 10:00:00", "landed_at": t("2026-05-03 11:00:00")},
        {"event_id": None, "user_email": "b@corp.example", "source_ip": "10.0.0.2",
         "event_time": "junk"},
    ])
    clean = cleanse.clean_security_logs(df, AS_OF).collect()
    assert len(clean) == 1
    assert (clean[0].event_type, clean[0].success) == ("login_failure", False)
    summary_rows = {(r.rule_failed): r.bad_record_count for r in cleanse.bad_records_summary(
        {"security_logs": df}, AS_OF).collect()}
    # The junk row counts under both the time rule and the missing id rule.
    assert summary_rows["invalid_or_missing_timestamp"] == 1
    assert summary_rows["missing_event_id"] == 1
    assert summary_rows["duplicate_records_removed"] == 1


def _runs(spark, rows):
    return cleanse.clean_run_logs(landed(spark, "pipeline_logs", rows), AS_OF)


def _admin(spark, rows):
    return staging.flag_admin_events(staging.stage_admin_events(
        landed(spark, "admin_events", rows)), AS_OF)


def test_config_failure_band_edges(spark):
    runs = _runs(spark, [{"run_id": "R1", "pipeline_name": "orders-pipeline", "status": "failed",
                          "start_time": "2026-05-22 02:30:00"}])
    gaps = {"A_m1": -1, "A_0": 0, "A_1800": 1800, "A_1801": 1801}
    base = t("2026-05-22 02:30:00")
    admin = _admin(spark, [
        {"admin_event_id": k, "admin_user": "admin", "action": "config_changed",
         "target_service": "orders-pipeline",
         "event_time": (base - dt.timedelta(seconds=g)).isoformat(sep=" ")}
        for k, g in gaps.items()])
    got = {r.security_event_id for r in correlate.correlate_config_failure(runs, admin).collect()}
    assert got == {"A_0", "A_1800"}


def test_config_failure_loose_and_exact_service_match(spark):
    runs = _runs(spark, [{"run_id": "R1", "pipeline_name": "orders-pipeline", "status": "failed",
                          "start_time": "2026-05-22 02:30:00"}])
    admin = _admin(spark, [
        {"admin_event_id": f"A{i}", "admin_user": "admin", "action": "config_changed",
         "target_service": s, "event_time": "2026-05-22 02:20:00"}
        for i, s in enumerate(["orders-pipeline", "dashboard", "payments-pipeline", None])])
    loose = {r.security_event_id for r in correlate.correlate_config_failure(runs, admin).collect()}
    exact = {r.security_event_id for r in correlate.correlate_config_failure(
        runs, admin, match="exact").collect()}
    # A service without the -pipeline suffix matches every job in the loose rule.
    assert loose == {"A0", "A1"}
    assert exact == {"A0"}


def _flagged(spark, rows):
    return staging.flag_security_logs(staging.stage_security_logs(
        landed(spark, "security_logs", rows)), AS_OF)


def test_lateral_movement_edges(spark):
    base = t("2026-05-22 02:05:00")
    rows = [{"event_id": "ESC", "event_type": "privilege_escalation", "user_email": "u",
             "event_time": base.isoformat(sep=" ")}]
    for g in (-1, 0, 600, 601):
        rows.append({"event_id": f"T{g}", "event_type": "api_token_rotation", "user_email": "u",
                     "event_time": (base + dt.timedelta(seconds=g)).isoformat(sep=" ")})
    rows.append({"event_id": "TX", "event_type": "api_token_rotation", "user_email": "v",
                 "event_time": base.isoformat(sep=" ")})
    out = correlate.correlate_lateral_movement(_flagged(spark, rows)).collect()
    assert sorted(r.correlation_id for r in out) == ["CORR2_ESC_T0", "CORR2_ESC_T600"]
    assert {r.time_diff_minutes for r in out} == {0.0, 10.0}


def test_exfiltration_edges(spark):
    base = t("2026-05-22 03:00:00")
    rows = [{"event_id": "X", "event_type": "large_data_export", "user_email": "u",
             "event_time": base.isoformat(sep=" ")}]
    for g in (-7200, -7199, 7199, 7200):
        rows.append({"event_id": f"V{g}", "event_type": "impossible_travel", "user_email": "w",
                     "event_time": (base + dt.timedelta(seconds=g)).isoformat(sep=" ")})
    out = correlate.correlate_exfiltration(_flagged(spark, rows)).collect()
    assert sorted(r.security_event_id + r.correlation_id for r in out) == sorted(
        ["XCORR3_X_V-7199", "XCORR3_X_V7199"])


def test_exfiltration_of_the_same_user(spark):
    rows = [{"event_id": i, "event_type": kind, "user_email": user, "event_time": "2026-05-22 03:00:00"}
            for i, kind, user in (("X", "large_data_export", "u"), ("V1", "impossible_travel", "u"),
                                  ("V2", "impossible_travel", "w"))]
    out = correlate.correlate_exfiltration(_flagged(spark, rows), same_user=True).collect()
    assert [r.correlation_id for r in out] == ["CORR3_X_V1"]


def test_scores(spark):
    rows = [{"run_id": f"R{i}", "pipeline_name": "silver-job", "status": "success",
             "start_time": "2026-05-02 10:00:00", "duration_seconds": d}
            for i, d in enumerate(range(100, 1100, 100))]
    rows.append({"run_id": "BAD", "pipeline_name": "silver-job", "status": "failed",
                 "start_time": "2026-05-02 10:00:00", "duration_seconds": 5000,
                 "error_message": "schema_mismatch_detected"})
    scored = {r.run_id: r for r in reliability.score_runs(_runs(spark, rows), AS_OF).collect()}
    p90 = scored["R0"].p90_duration_seconds
    assert scored["BAD"].reliability_score == 10
    at_p90 = [r for r in scored.values() if r.duration_seconds == p90]
    assert at_p90 and at_p90[0].reliability_score == 100
    assert scored["R0"].is_row_count_anomaly is None


def _orders_checks(spark, negatives=0, nulls=0, total=100):
    rows = []
    for i in range(total):
        amount = -1.0 if i < negatives else (None if i < negatives + nulls else 10.0)
        rows.append({"order_id": f"O{i}", "customer_id": "C", "currency": "USD",
                     "amount": amount, "created_at": "2026-05-02 10:00:00"})
    clean = cleanse.clean_orders(landed(spark, "order_feed", rows), AS_OF)
    return {r.check_name: r for r in quality.order_quality_checks(clean).collect()}


def test_negative_amount_ladder(spark):
    for n, status in [(0, "pass"), (1, "warn"), (50, "warn"), (51, "fail")]:
        assert _orders_checks(spark, negatives=n, total=200)["negative_amount"].status == status


def test_null_spike_ladder(spark):
    for n, sev in [(1, "low"), (2, "medium"), (5, "medium"), (6, "critical")]:
        assert _orders_checks(spark, nulls=n)["null_spike_amount"].severity == sev


def test_failure_rate_ladder(spark):
    for n, status in [(5, "pass"), (6, "warn"), (15, "warn"), (16, "fail")]:
        rows = [{"run_id": f"R{i}", "pipeline_name": "silver-job",
                 "status": "failed" if i < n else "success", "start_time": "2026-05-02 10:00:00"}
                for i in range(100)]
        got = {r.check_name: r for r in quality.run_quality_checks(_runs(spark, rows)).collect()}
        assert got["pipeline_failure_rate"].status == status


def test_checks_on_empty_tables_pass(spark):
    orders = cleanse.clean_orders(landed(spark, "order_feed", []), AS_OF)
    runs = _runs(spark, [])
    results = quality.quality_check_results(quality.order_quality_checks(orders),
                                            quality.run_quality_checks(runs), AS_OF).collect()
    assert len(results) == 10 and {r.status for r in results} == {"pass"}


def test_detectors_on_planted_scenario(spark):
    base = t("2026-05-15 02:00:00")
    rows = [{"event_id": f"BRUTE{i:06d}", "event_type": "brute_force", "user_email": "admin",
             "region": "us-east-1", "event_time": (base + dt.timedelta(seconds=12 * i)).isoformat(
                 sep=" ")} for i in range(50)]
    rows += [{"event_id": "TRAVEL1", "event_type": "impossible_travel", "user_email": "eng",
              "region": "us-east-1", "event_time": "2026-05-20 03:00:00"},
             {"event_id": "TRAVEL2", "event_type": "impossible_travel", "user_email": "eng",
              "region": "ap-south-1", "event_time": "2026-05-20 03:30:00"}]
    flagged = _flagged(spark, rows)
    bf = detect.detect_brute_force(flagged, AS_OF).collect()
    assert len(bf) == 1 and bf[0].event_count == 50
    assert bf[0].last_seen == t("2026-05-15 02:09:48") and bf[0].alert_id == "BF_admin_us-east-1"
    it = detect.detect_impossible_travel(flagged, AS_OF).collect()
    assert [(r.alert_id, r.region, r.event_count) for r in it] == [("IT_eng", "multiple", 2)]
    assert staging.security_alert_events(flagged, AS_OF).count() == 52
    hours = summary.hourly_incident_summary(flagged, AS_OF).filter(
        F.col("brute_force_count") > 0).collect()
    assert [r.brute_force_count for r in hours] == [50]


def test_cleaners_tolerate_other_feed_layouts(spark):
    # Made-up CSV-style feed: messy headers, a differently named time column, no lineage.
    df = spark.createDataFrame(
        [("O1", "C1", "2026-05-02 10:00:00", 5.0), ("O1", "C1", "2026-05-02 10:00:00", 5.0),
         ("O2", None, "junk", 7.0)],
        "` Order-ID ` string, `Customer.Id` string, order_time string, amount double")
    clean = cleanse.clean_orders(df, AS_OF).collect()
    assert [(r.order_id, r.created_at) for r in clean] == [("O1", t("2026-05-02 10:00:00"))]
    assert clean[0].currency is None
    counts = {r.rule_failed: r.bad_record_count
              for r in cleanse.bad_records_summary({"orders": df}, AS_OF).collect()}
    assert counts == {"invalid_or_missing_timestamp": 1, "missing_order_id": 0,
                      "missing_customer_id": 1, "duplicate_records_removed": 1}


def test_feed_without_time_column_keeps_and_counts_all(spark):
    df = spark.createDataFrame([("E1", "u", "10.0.0.1"), ("E2", "v", None)],
                               "event_id string, user_email string, source_ip string")
    assert cleanse.clean_security_logs(df, AS_OF).count() == 1
    counts = {r.rule_failed: r.bad_record_count
              for r in cleanse.bad_records_summary({"security_logs": df}, AS_OF).collect()}
    assert counts["missing_timestamp_column"] == 2 and counts["missing_source_ip"] == 1


def test_admin_key_falls_back_to_event_id(spark):
    df = spark.createDataFrame(
        [("E1", "root", "config_changed", "2026-05-02 10:00:00"),
         ("E1", "root", "config_changed", "2026-05-02 10:00:00")],
        "event_id string, admin_user string, action string, event_time string")
    assert cleanse.clean_admin_events(df, AS_OF).count() == 1


def test_cleaning_twice_changes_nothing(spark, sf001):
    from tidewatch.plans.layers import Layers
    logs = Layers(spark, sf001).feeds.security_logs
    once = cleanse.clean_security_logs(logs, AS_OF)
    relanded = once.select(
        "event_id", "event_type", "user_email", "source_ip", "region",
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        F.lower(F.col("success").cast("string")).alias("success"), "risk_score", "device_type",
        F.lit("landing/again.csv").alias("source_file"),
        F.lit(t("2026-06-02 00:00:00")).alias("landed_at"))
    twice = cleanse.clean_security_logs(relanded, AS_OF)
    cols = [c for c in once.columns if not c.startswith("silver_load")]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0


def test_advice_of_a_pair_is_plain_joined_text(spark):
    # Made up for the test: changes with and without a user, before one failed run.
    noon = t("2026-05-02 12:00:00")
    runs = spark.createDataFrame([("R", "a-pipeline", "failed", noon, "e")],
                                 "run_id string, pipeline_name string, status string, start_time timestamp, error_message string")
    changes = spark.createDataFrame(
        [(i, user, "config_changed", "a-pipeline", noon, True) for i, user in (("1", "%s"), ("2", None))],
        "admin_event_id string, admin_user string, action string, target_service string, event_time timestamp, is_config_change boolean")
    found = correlate.correlate_config_failure(runs, changes)
    assert {r.security_event_id: r.recommendation for r in found.collect()} == {
        i: f"Review the recent change to a-pipeline made by {user} before rerunning the job" for i, user in (("1", "%s"), ("2", "null"))}
    assert "format_string" not in found._jdf.queryExecution().optimizedPlan().toString()
