"""The history of the reliability checks equals running them night by night."""

import datetime as dt

import pytest

from rows import landed
from tidewatch.operators.check_history import check_history
from tidewatch.plans import reliability
from tidewatch.plans.layers import Layers

COLUMNS = ("check_name", "dataset_name", "status", "observed_value", "bad_record_count", "severity")


@pytest.mark.parametrize("night", ["2026-05-02", "2026-05-13", "2026-05-21", "2026-06-08"])
def test_history_equals_a_run_of_that_night(spark, odd, night):
    cutoff = f"{night} 00:00:00"
    first = str(dt.datetime.fromisoformat(cutoff) - dt.timedelta(days=1))
    feeds = Layers(spark, odd).feeds
    history = check_history(feeds.order_feed, feeds.pipeline_logs, first, cutoff)
    single = Layers(spark, odd, cutoff, landed_until=cutoff).check_results
    got = sorted(tuple(r) for r in history.filter(f"run_timestamp = '{cutoff}'").select(*COLUMNS).collect())
    assert got == sorted(tuple(r) for r in single.select(*COLUMNS).collect())


def test_every_night_has_ten_rows_and_status_series(spark, odd):
    rows = reliability.check_history(spark, odd).collect()
    assert len(rows) == len({(r.run_timestamp, r.check_name) for r in rows}) == 380
    levels = {"pass": 0, "warn": 1, "fail": 2}
    for name in {r.check_name for r in rows}:
        before = None
        for r in sorted((r for r in rows if r.check_name == name), key=lambda r: r.run_timestamp):
            step = None if before is None else levels[r.status] - levels[before.status]
            assert r.change == {None: None, 0: "same"}.get(step, "worse" if step and step > 0 else "better")
            assert r.status_since == (before.status_since if step == 0 else r.run_timestamp)
            before = r


def test_a_correction_changes_only_later_nights(spark):
    # Made-up orders: a negative amount that is corrected two days later.
    orders = landed(spark, "order_feed", [
        {"order_id": "O1", "customer_id": "C1", "created_at": "2026-05-01 08:00:00", "amount": amount, "currency": "USD",
         "landed_at": dt.datetime(2026, 5, day)} for amount, day in ((-5.0, 3), (5.0, 5))])
    runs = landed(spark, "pipeline_logs", [])
    history = check_history(orders, runs, "2026-05-02 00:00:00", "2026-05-06 00:00:00")
    got = [(r.run_timestamp.day, r.status, r.change, r.status_since.day) for r in
           history.filter("check_name = 'negative_amount'").orderBy("run_timestamp").collect()]
    assert got == [(2, "pass", None, 2), (3, "warn", "worse", 3), (4, "warn", "same", 3), (5, "pass", "better", 5),
                   (6, "pass", "same", 5)]
