"""Series of close events, interval joins and shared token failures against plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rows import landed
from tidewatch.operators.bandjoin import interval_join
from tidewatch.operators.episodes import shared_token_failures
from tidewatch.operators.windows import series_by_gap

START = dt.datetime(2026, 5, 3, 23, 0)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def made_up(seed, n=400):
    draw = random.Random(seed)
    # One key has most of the rows; some rows share a second and some gaps are exactly the limit.
    return [(draw.choice(["hot", "hot", "hot", "a", None]), draw.randrange(600) * 60 + draw.choice([0, 0, 30])) for _ in range(n)]


def series(rows, within):
    found, last = {}, {}
    for key, t in sorted(rows, key=lambda r: r[1]):
        groups = found.setdefault(key, [])
        if key not in last or t - last[key] > within:
            groups.append([])
        groups[-1].append(t)
        last[key] = t
    return sorted(((k or ""), *g) for k, groups in found.items() for g in groups)


def test_series_by_gap_over_bucket_edges(spark):
    for within, bucket in ((60, 3600), (120, 300), (0, 600)):
        rows = made_up(within)
        df = spark.createDataFrame([(k, at(t), t) for k, t in rows], "key string, ts timestamp, t long")
        df = df.unionByName(spark.createDataFrame([("a", None, 0)], df.schema)).repartition(4)
        found = series_by_gap(df, "key", "ts", within, bucket).groupBy("key", "_series").agg(F.sort_array(F.collect_list("t")))
        assert sorted(((r[0] or ""), *r[2]) for r in found.collect()) == series(rows, within)


def test_interval_join_equals_all_pairs(spark):
    draw = random.Random(5)
    spans = [(i, at(a), at(a + draw.choice([0, 50, 4000, 90_000, -5])), draw.choice("xy")) for i, a in enumerate(range(0, 40_000, 900))]
    events = [(i, at(t), draw.choice("xyz")) for i, t in enumerate(range(0, 130_000, 450))]
    found = interval_join(spark.createDataFrame(spans, "i long, a timestamp, b timestamp, k string"),
                          spark.createDataFrame(events, "j long, t timestamp, l string"), "a", "b", "t", [("k", "l")])
    want = sorted((i, j) for i, a, b, k in spans for j, t, x in events if a <= t <= b and k == x)
    assert want and sorted((r.i, r.j) for r in found.collect()) == want


def test_shared_token_failures(spark):
    def event(i, token, minute, service, kind="token_expired"):
        return {"token_event_id": f"T{i}", "token_id": token, "event_type": kind, "service_name": service,
                "event_time": str(at(60 * minute)), "status": "expired"}

    tokens = landed(spark, "api_token_events", [
        event(1, "t1", 0, "a-job"), event(2, "t1", 30, "b-job", "token_failed_auth"), event(3, "t1", 60, "b-job"),
        event(4, "t1", 91, "a-job"), event(5, "t2", 0, "a-job"), event(6, "t2", 1, "a-job"),
        event(7, "t2", 2, "b-job", "token_used"), {**event(8, "t2", 2, "b-job"), "event_time": "n/a"},
        event(9, "t3", 5, "A-job"), event(10, "t3", 5, "b-job", "token_revoked")])
    runs = spark.createDataFrame(
        [("a-job", "failed", at(0)), ("b-job", "failed", at(5400)), ("b-job", "failed", at(5401)),
         ("a-job", "success", at(60)), ("c-job", "failed", at(60)), ("b-job", "failed", at(299))],
        "pipeline_name string, status string, start_time timestamp")
    found = {tuple(r[:4]) + (tuple(r.services), r.failed_runs) for r in shared_token_failures(tokens, runs).collect()}
    assert found == {("t1", at(0), at(3600), 3, ("a-job", "b-job"), 3), ("t3", at(300), at(300), 2, ("A-job", "b-job"), 0)}
