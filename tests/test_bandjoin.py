"""The bucketed band join equals the plain inequality join."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.operators.bandjoin import band_join, split_dense

BASE = dt.datetime(2026, 5, 1)


def frame(spark, rows, prefix):
    return spark.createDataFrame(
        [(i, k, None if s is None else BASE + dt.timedelta(seconds=s)) for i, (k, s) in
         enumerate(rows)], f"{prefix}_id int, {prefix}_k string, {prefix}_t timestamp")


def brute(left, right, lo, hi, keyed):
    out = []
    for i, (k, s) in enumerate(left):
        for j, (k2, s2) in enumerate(right):
            if s is None or s2 is None:
                continue
            if keyed and (k is None or k2 is None or k != k2):
                continue
            if lo <= s - s2 <= hi:
                out.append((i, j))
    return sorted(out)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(0, 20000))), max_size=25)


@settings(max_examples=25, deadline=None)
@given(rows, rows, st.integers(-8000, 8000), st.integers(0, 8000), st.booleans(),
       st.sampled_from([1, 7, 100_000_000]))
def test_band_join_equals_brute_force(spark, left, right, lo, width, keyed, pairs_per_task):
    hi = lo + width
    keys = [("l_k", "r_k")] if keyed else []
    out = band_join(frame(spark, left, "l"), frame(spark, right, "r"), "l_t", "r_t", lo, hi,
                    keys=keys, pairs_per_task=pairs_per_task)
    got = sorted((r.l_id, r.r_id) for r in out.select("l_id", "r_id").collect())
    assert got == brute(left, right, lo, hi, keyed)


def test_duplicates_give_repeated_pairs(spark):
    left = [("a", 100)]
    right = [("a", 50), ("a", 50)]
    out = band_join(frame(spark, left, "l"), frame(spark, right, "r"), "l_t", "r_t", 0, 60)
    assert out.count() == 2


def test_plan_is_an_equi_join(spark):
    out = band_join(frame(spark, [("a", 1)], "l"), frame(spark, [("a", 1)], "r"),
                    "l_t", "r_t", 0, 1800)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_a_dense_bucket_is_dealt_to_many_parts(spark):
    left = spark.range(1000).selectExpr("id l_id", "if(id < 900, 1L, id) l_b")
    right = spark.range(300).selectExpr("id r_id", "if(id < 200, 1L, id + 700) r_b")
    a, b = split_dense(left, right, ["l_b"], ["r_b"], pairs_per_task=2500)
    dense = a.join(b, (a.l_b == b.r_b) & (a._band_lpart == b._band_rpart)).filter("l_b = 1")
    sizes = [r["count"] for r in dense.groupBy("_band_lpart").count().collect()]
    assert sum(sizes) == 900 * 200
    assert len(sizes) == 18 * 4 and max(sizes) < 2 * 2500
    # Other buckets are neither copied nor split.
    assert a.filter("l_b <> 1").count() == 100 and b.filter("r_b <> 1").count() == 100


def test_many_pairs_of_few_rows_are_dealt_to_several_tasks(spark, monkeypatch):
    from tidewatch.operators import bandjoin
    monkeypatch.setattr(bandjoin, "PAIRS_TOGETHER", 1000)
    times = lambda name: spark.range(400).selectExpr(f"id {name}_id", f"timestamp_seconds(id * 100) {name}_time")
    pairs = band_join(times("l"), times("r"), "l_time", "r_time", 0, 2000)
    sizes = pairs.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == sum(min(i, 20) + 1 for i in range(400))
    assert max(sizes) < sum(sizes) / 2
