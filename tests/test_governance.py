"""Assertions, contracts, quarantine and drift on small built tables."""

import datetime as dt

from rows import landed
from tidewatch.operators import assertions, governance, staging

AS_OF = "2026-06-01 00:00:00"


def test_impossible_travel_assertion(spark):
    df = spark.createDataFrame([
        ("u", "us-east-1", dt.datetime(2026, 5, 1, 10)),
        ("u", "eu-west-1", dt.datetime(2026, 5, 1, 10, 30))],
        "user_email string, region string, event_time timestamp")
    assert assertions.assert_no_impossible_travel(df).count() == 1
    later = df.unionByName(spark.createDataFrame(
        [("u", "us-east-1", dt.datetime(2026, 5, 2, 10))], df.schema))
    assert assertions.assert_no_impossible_travel(later).count() == 0


def test_assertion_report_counts(spark):
    valid = spark.createDataFrame([("O1", 1.0, "USD"), ("O1", 2.0, "JPY"), (None, None, None)],
                                  "order_id string, amount double, currency string")
    rep = {(r.column_name, r.test): (r.failures, r.status) for r in assertions.assertion_report(
        {"valid_orders": valid.withColumn("created_at", valid.amount)},
        tuple(a for a in assertions.MODEL_SUITE if a.model == "valid_orders")).collect()}
    assert rep[("order_id", "unique")] == (1, "fail")
    assert rep[("order_id", "not_null")] == (1, "fail")
    assert rep[("currency", "accepted_values")] == (1, "fail")
    assert rep[("*", "min_row_count")] == (1, "fail")


def test_quarantine_rules_in_order(spark):
    df = landed(spark, "order_feed", [
        {"order_id": "O1", "customer_id": "C", "amount": 5.0, "currency": " usd ",
         "created_at": "2026-05-02 10:00:00"},
        {"order_id": None, "customer_id": None, "amount": -1.0, "currency": None,
         "created_at": "2019-05-02 10:00:00"},
        {"order_id": "O3", "customer_id": "C", "amount": None, "currency": "XXX",
         "created_at": "junk"},
    ])
    got = {r.order_id: (r.failed_rules, r.quarantined)
           for r in governance.quarantine_bad_rows(df, AS_OF).collect()}
    assert got["O1"] == ([], False)
    assert got[None] == (["missing_order_id", "missing_customer_id", "created_at_out_of_range",
                          "non_positive_amount", "invalid_currency"], True)
    assert got["O3"] == (["invalid_created_at", "missing_amount", "invalid_currency"], True)


def test_profile_drift(spark):
    base = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    cur = spark.createDataFrame([(1.0, None, "z")], "x double, y string, w string")
    got = {r.column_name: r for r in governance.profile_drift(base, cur).collect()}
    assert got["x"].change == "retyped" and got["w"].change == "added"
    assert got["y"].change == "same" and got["y"].null_rate_change == 0.5
    assert got["w"].baseline_null_rate is None and got["x"].current_rows == 1


def test_contract_flags_broken_terms(spark):
    df = landed(spark, "order_feed", [
        {"order_id": "O1", "customer_id": None, "amount": -3.0, "currency": "JPY",
         "created_at": "2026-05-02 10:00:00"},
        {"order_id": "O1", "customer_id": "C", "amount": 3.0, "currency": "USD",
         "created_at": "2026-05-02 10:00:00"}])
    got = {(r.check, r.column_name): r.failures for r in governance.validate_contract(
        df, governance.FEED_CONTRACTS["order_feed"], AS_OF).collect()}
    assert got[("unique", "order_id")] == 1 and got[("required", "customer_id")] == 1
    assert got[("allowed_values", "currency")] == 1 and got[("constraint", "amount_positive")] == 1
    assert got[("type", "amount")] == 0 and got[("min_rows", "*")] == 1


def test_orders_without_a_customer_column_are_quarantined(spark):
    orders = landed(spark, "order_feed", [
        {"order_id": "O1", "amount": 5.0, "currency": "USD", "created_at": "2026-05-03 10:00:00"}]).drop("customer_id")
    [row] = governance.quarantine_bad_rows(orders).collect()
    assert row.failed_rules == ["missing_customer_id"]
    assert staging.stage_orders(orders).first().customer_id is None
