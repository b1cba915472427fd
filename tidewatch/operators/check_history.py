"""History of the data reliability checks over daily runs, computed in one pass.

A run at midnight sees the rows landed by then.  A cleaned row therefore counts from
the first run after it landed until a later copy of it replaces it.  Rows are counted
for each such span of runs, of which there are few, and only the counts are then
copied to the runs of their span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import STALE_RUN_HOURS
from tidewatch.functions import as_timestamp
from tidewatch.operators import cleanse, quality

RUN, SPAN = "run_timestamp", ["_since", "_until"]
STATUSES = ("pass", "warn", "fail")


def runs_between(column_from, column_to):
    """The midnights from one time to another, both included."""
    return F.explode(F.sequence(column_from, column_to, F.expr("interval 1 day")))


def counted_copies(df: DataFrame, rule: cleanse.CleaningRule, first: str, last: str) -> DataFrame:
    """Cleaned rows with the first and last daily run, ``_since`` and ``_until``, that count them."""
    start, end, one_day = as_timestamp(first), as_timestamp(last), F.expr("interval 1 day")

    def choose(kept: DataFrame) -> DataFrame:
        midnight = F.date_trunc("day", "landed_at")
        seen = F.greatest(start, F.when(midnight == F.col("landed_at"), midnight).otherwise(midnight + one_day))
        kept = kept.withColumn("_since", seen).filter(F.col("_since") <= end)
        replaced = F.lag("_since").over(cleanse.latest_first(kept, rule.key))
        return (kept.withColumn("_until", F.coalesce(replaced - one_day, end))
                .filter(F.col("_since") <= F.col("_until")))

    return cleanse.clean_copies(df, rule, choose)


def _per_run(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Counts of spans added up for every run; a run without rows counts zero."""
    measures = [c for c in counts.columns if c not in SPAN]
    daily = counts.select(runs_between(*SPAN).alias(RUN), *measures).groupBy(RUN).agg(
        *[F.sum(c).alias(c) for c in measures])
    return runs.join(daily, RUN, "left").fillna(0, measures)


def _stale_jobs(logs: DataFrame, stale_hours: int) -> DataFrame:
    """For each run, the jobs whose newest start lies over ``stale_hours`` behind that of all jobs."""
    newest = logs.groupBy(*SPAN, "pipeline_name").agg(F.max("start_time").alias("_start"))
    newest = newest.select(runs_between(*SPAN).alias(RUN), "pipeline_name", "_start").groupBy(
        RUN, "pipeline_name").agg(F.unix_timestamp(F.max("_start")).alias("_start"))
    behind = F.max("_start").over(Window.partitionBy(RUN)) - F.col("_start")
    return newest.withColumn("_behind", behind).groupBy(RUN).agg(
        F.count_if(F.col("_behind") > stale_hours * 3600).alias("stale"))


def check_history(orders: DataFrame, logs: DataFrame, first: str, last: str,
                  stale_hours: int = STALE_RUN_HOURS) -> DataFrame:
    """The ten checks of landed orders and job runs at every midnight from ``first`` to ``last``.

    ``change`` tells whether a check got worse or better since the run before, and
    ``status_since`` when the unbroken series of runs with its status began.
    """
    runs = orders.sparkSession.range(1).select(runs_between(as_timestamp(first), as_timestamp(last)).alias(RUN))
    missing = quality.missing_columns(logs.columns, orders.columns)
    kept_orders = counted_copies(orders, cleanse.ORDERS, first, last)
    kept_logs = counted_copies(logs, cleanse.PIPELINE_LOGS, first, last)
    order_counts = _per_run(quality.order_counts(kept_orders, by=SPAN), runs)
    run_counts = _per_run(quality.run_counts(kept_logs, by=SPAN), runs).join(
        _stale_jobs(kept_logs, stale_hours), RUN, "left").fillna(0, ["stale"])
    results = quality.grade_orders(order_counts, [RUN]).unionByName(quality.grade_runs(run_counts, missing, [RUN]))

    in_order = Window.partitionBy("check_name").orderBy(RUN)
    level = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
    results = results.withColumn("_level", level).withColumn("_before", F.lag("_level").over(in_order))
    began = F.when(F.col("_before").isNull() | (F.col("_before") != F.col("_level")), F.col(RUN))
    change = (F.when(F.col("_level") > F.col("_before"), "worse").when(F.col("_level") < F.col("_before"), "better")
              .when(F.col("_level") == F.col("_before"), "same"))
    return results.select(
        RUN, "check_name", "dataset_name", "status", "observed_value", "bad_record_count", "severity",
        change.alias("change"), F.last(began, ignorenulls=True).over(in_order).alias("status_since"))
