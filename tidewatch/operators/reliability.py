"""Job run statistics and reliability scores.

Per-job statistics are grouped aggregates with partial aggregation; the
exact 90th percentile is Spark's ``percentile_disc``, whose buffer is a map of
distinct durations to counts, so it is bounded by the number of distinct
durations rather than by the number of runs.  Scores join every run to its
job's statistics; that side has one row per job, so adaptive execution turns
the join into a broadcast at runtime without shuffling the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import (DEFAULT_AS_OF, NULL_SPIKE_ERRORS, ROW_COUNT_ERRORS,
                              SCHEMA_DRIFT_ERRORS)
from tidewatch.functions import as_timestamp
from tidewatch.operators.quality import hours_behind, latest_starts
from tidewatch.session import materialize

def p90_exact():
    """Smallest duration with at least 90% of the job's durations at or below it."""
    return F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration_seconds)")

RUN_COLUMNS = ("run_id", "pipeline_name", "status", "start_time", "end_time",
               "duration_seconds", "records_processed", "error_message", "trigger_type")


def run_stats(runs: DataFrame, exact: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per job: average duration and records, 90th-percentile duration, total and failed runs.

    With ``exact=False`` the percentile is ``percentile_approx`` (rank error at
    most ``n / accuracy``); with ``exact=True`` it is the discrete percentile.
    """
    p90 = p90_exact() if exact else F.percentile_approx("duration_seconds", 0.9, accuracy)
    return runs.groupBy("pipeline_name").agg(
        F.round(F.avg("duration_seconds"), 1).alias("avg_duration_seconds"),
        p90.cast("int").alias("p90_duration_seconds"),
        F.round(F.avg("records_processed"), 0).alias("avg_records_processed"),
        F.count(F.lit(1)).alias("total_runs_per_pipeline"),
        F.count_if(F.col("status") == "failed").alias("failed_runs_per_pipeline"))


def run_freshness(runs: DataFrame) -> DataFrame:
    """Per job: latest run start and hours since, measured from the newest run overall.

    Only the latest start of each job is stored for the second look, not the runs.
    """
    return hours_behind(materialize(latest_starts(runs)))


def run_failure_rates(runs: DataFrame) -> DataFrame:
    """Per job: total runs, failed runs and failure rate (4 decimals), highest first."""
    return (runs.groupBy("pipeline_name")
            .agg(F.count(F.lit(1)).alias("total_runs"),
                 F.count_if(F.col("status") == "failed").alias("failed_runs"))
            .withColumn("failure_rate",
                        F.round(F.col("failed_runs") / F.col("total_runs"), 4))
            .orderBy(F.col("failure_rate").desc(), F.col("pipeline_name").asc()))


def score_runs(runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reliability score (0-100) of every run with its six penalty flags."""
    stats = runs.groupBy("pipeline_name").agg(
        F.round(F.avg("duration_seconds"), 1).alias("avg_duration_seconds"),
        p90_exact().cast("int").alias("p90_duration_seconds"))
    err = F.col("error_message")
    flags = {
        "is_failed": F.col("status") == "failed",
        "is_warning": F.col("status") == "warning",
        "is_slow": F.col("duration_seconds") > F.col("p90_duration_seconds"),
        "is_row_count_anomaly": err.isin(list(ROW_COUNT_ERRORS)),
        "is_null_spike": err.isin(list(NULL_SPIKE_ERRORS)),
        "is_schema_drift": err.isin(list(SCHEMA_DRIFT_ERRORS)),
    }
    penalties = {"is_failed": 50, "is_warning": 10, "is_slow": 15, "is_row_count_anomaly": 15,
                 "is_null_spike": 15, "is_schema_drift": 25}
    scored = runs.select(*RUN_COLUMNS).join(stats, "pipeline_name", "left").withColumns(flags)
    total = F.lit(100)
    for name, cost in penalties.items():
        total = total - F.when(F.col(name), F.lit(cost)).otherwise(F.lit(0))
    return scored.select(
        *RUN_COLUMNS, "avg_duration_seconds", "p90_duration_seconds", *flags.keys(),
        F.greatest(F.lit(0), total).cast("int").alias("reliability_score"),
        as_timestamp(as_of).alias("gold_load_timestamp"))


def run_status_summary(scored: DataFrame) -> DataFrame:
    """Per job and status: runs, mean score (1 decimal), slow and row-count-anomaly runs."""
    return scored.groupBy("pipeline_name", "status").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.round(F.avg("reliability_score"), 1).alias("avg_reliability_score"),
        F.count_if(F.col("is_slow")).alias("slow_runs"),
        F.count_if(F.col("is_row_count_anomaly")).alias("row_anomaly_runs"))
