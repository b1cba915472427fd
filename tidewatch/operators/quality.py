"""Graded data reliability checks.

Each check yields one row: a bad-record count ``n``, a ratio ``r = n / rows``
and a ladder of rungs; the first rung that holds sets status and severity.
All the counts of one table come from a single fused aggregate, and the rows
are produced from that one-row result with ``inline``, so grading a table
costs one scan however many checks it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import (ACCEPTED_CURRENCIES, DEFAULT_AS_OF, EXPECTED_ORDER_COLUMNS,
                              EXPECTED_RUN_COLUMNS, NULL_SPIKE_ERRORS, ROW_COUNT_ERRORS,
                              SCHEMA_DRIFT_ERRORS, STALE_RUN_HOURS)
from tidewatch.functions import as_of_date, as_timestamp
from tidewatch.operators.combine import merge_single_rows

CHECK_COLUMNS = ("dataset_name", "check_name", "status", "observed_value", "threshold",
                 "bad_record_count", "severity")

# Check order of the report.
CHECK_ORDER = ("negative_amount", "invalid_currency", "null_spike_amount", "duplicate_records",
               "bad_record_ratio", "pipeline_failure_rate", "row_count_anomaly",
               "null_spike_pipeline", "schema_drift", "freshness_failure")

# Checks whose observed value is a ratio (reported as a percentage).
RATIO_CHECKS = ("negative_amount", "null_spike_amount", "duplicate_records", "bad_record_ratio",
                "pipeline_failure_rate")


@dataclass(frozen=True)
class Rung:
    on: str          # "n", "r" or "m": which measure is compared
    above: float
    status: str
    severity: str


@dataclass(frozen=True)
class Check:
    name: str
    observed: str    # "r", "n" or "n+m"
    threshold: float
    ladder: tuple[Rung, ...]


ORDER_CHECKS = (
    Check("negative_amount", "r", 0.0, (Rung("n", 50, "fail", "high"),
                                        Rung("n", 0, "warn", "medium"))),
    Check("invalid_currency", "n", 0.0, (Rung("n", 0, "fail", "high"),)),
    Check("null_spike_amount", "r", 0.01, (Rung("r", 0.05, "fail", "critical"),
                                           Rung("r", 0.01, "warn", "medium"),
                                           Rung("n", 0, "warn", "low"))),
    Check("duplicate_records", "r", 0.01, (Rung("r", 0.01, "fail", "high"),
                                           Rung("n", 0, "warn", "medium"))),
    Check("bad_record_ratio", "r", 0.05, (Rung("r", 0.05, "fail", "high"),
                                          Rung("r", 0.01, "warn", "medium"),
                                          Rung("n", 0, "warn", "low"))),
)

RUN_CHECKS = (
    Check("pipeline_failure_rate", "r", 0.15, (Rung("r", 0.15, "fail", "critical"),
                                               Rung("r", 0.05, "warn", "high"))),
    Check("row_count_anomaly", "n", 100.0, (Rung("n", 100, "fail", "high"),
                                            Rung("n", 0, "warn", "medium"))),
    Check("null_spike_pipeline", "n", 100.0, (Rung("n", 100, "fail", "high"),
                                              Rung("n", 0, "warn", "medium"))),
    Check("schema_drift", "n+m", 0.0, (Rung("m", 0, "fail", "critical"),
                                       Rung("n", 50, "fail", "high"),
                                       Rung("n", 0, "warn", "medium"))),
    Check("freshness_failure", "n", 0.0, (Rung("n", 0, "fail", "high"),)),
)


def _grade(check: Check, n: Column, rows: Column, m: Column) -> Column:
    r = F.when(rows > 0, n / rows).otherwise(F.lit(0.0))
    measures = {"n": n, "r": r, "m": m}
    status, severity = F.lit("pass"), F.lit("none")
    for rung in reversed(check.ladder):
        hit = measures[rung.on] > F.lit(rung.above)
        status = F.when(hit, F.lit(rung.status)).otherwise(status)
        severity = F.when(hit, F.lit(rung.severity)).otherwise(severity)
    observed = {"r": F.round(r, 6), "n": n.cast("double"),
                "n+m": (n + m).cast("double")}[check.observed]
    return F.struct(F.lit(check.name).alias("check_name"), status.alias("status"),
                    observed.alias("observed_value"),
                    F.lit(float(check.threshold)).alias("threshold"),
                    (n + m if check.observed == "n+m" else n).cast("bigint")
                    .alias("bad_record_count"),
                    severity.alias("severity"))


def _rows(counts: DataFrame, dataset: str, checks: tuple[Check, ...],
          measures: dict[str, tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    structs = []
    for c in checks:
        n_col, m_col = measures[c.name]
        structs.append(_grade(c, F.col(n_col), F.col("rows"),
                              F.col(m_col) if m_col else F.lit(0).cast("bigint")))
    return counts.select(*keep, F.lit(dataset).alias("dataset_name"),
                         F.inline(F.array(*structs))).select(*keep, *CHECK_COLUMNS)


def order_quality_checks(orders: DataFrame,
                         currencies: tuple[str, ...] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Five graded checks of the cleaned orders, from one aggregate."""
    return grade_orders(order_counts(orders, currencies))


def order_counts(orders: DataFrame, currencies: tuple[str, ...] = ACCEPTED_CURRENCIES,
                 by: Sequence[str] = ()) -> DataFrame:
    """What the order checks count, over all cleaned orders or for each group."""
    amount, currency = F.col("amount"), F.col("currency")
    return orders.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(amount < 0).alias("neg"),
        F.count_if(currency.isNotNull() & ~currency.isin(list(currencies))).alias("cur"),
        F.count_if(amount.isNull()).alias("nul"),
        F.count_distinct("order_id").alias("ids"),
        F.max(F.col("order_id").isNull().cast("int")).alias("has_null_id"))


def grade_orders(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The five order checks of each row of counts, beside its ``keep`` columns."""
    counts = counts.withColumns({
        "dup": F.col("rows") - F.col("ids") - F.coalesce(F.col("has_null_id"), F.lit(0)),
        "bad": F.col("neg") + F.col("cur") + F.col("nul")})
    return _rows(counts, "orders", ORDER_CHECKS, {
        "negative_amount": ("neg", None), "invalid_currency": ("cur", None),
        "null_spike_amount": ("nul", None), "duplicate_records": ("dup", None),
        "bad_record_ratio": ("bad", None)}, keep)


def job_latest_runs(runs: DataFrame) -> DataFrame:
    """Per job: the latest run start and the hours since, from the newest run of any job.

    The newest start over all runs is a scalar subquery over the grouped
    table (one row per job), so no join or global window touches the runs.
    """
    return hours_behind(latest_starts(runs))


def latest_starts(runs: DataFrame) -> DataFrame:
    """Per job: the latest run start."""
    return runs.groupBy("pipeline_name").agg(F.max("start_time").alias("latest_run_time"))


def hours_behind(latest: DataFrame) -> DataFrame:
    """``latest`` with each job's hours between its latest start and the newest of any job."""
    newest = latest.agg(F.max("latest_run_time")).scalar()
    return latest.withColumn(
        "hours_since_last_run",
        (F.unix_timestamp(newest) - F.unix_timestamp("latest_run_time")) / F.lit(3600.0))


def run_quality_checks(runs: DataFrame, order_columns: list[str] | None = None,
                       run_columns: list[str] | None = None,
                       stale_hours: int = STALE_RUN_HOURS) -> DataFrame:
    """Five graded checks of the cleaned job runs.

    ``order_columns`` and ``run_columns`` are the column names of the landed
    orders and runs tables; expected columns missing from them fail the
    schema-drift check.  They default to ``runs.columns`` and no order check.
    """
    if "start_time" in runs.columns and "pipeline_name" in runs.columns:
        stale = job_latest_runs(runs).agg(
            F.count_if(F.col("hours_since_last_run") > stale_hours).alias("stale"))
    else:
        stale = runs.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("stale"))
    missing = missing_columns(run_columns if run_columns is not None else runs.columns, order_columns)
    return grade_runs(merge_single_rows(run_counts(runs), stale), missing)


def missing_columns(run_columns: list[str], order_columns: list[str] | None = None) -> int:
    """How many expected columns the landed tables lack."""
    missing = [c for c in EXPECTED_RUN_COLUMNS if c not in run_columns]
    if order_columns is not None:
        missing += [c for c in EXPECTED_ORDER_COLUMNS if c not in order_columns]
    return len(missing)


def run_counts(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What the run checks count, over all cleaned runs or for each group."""
    err = F.col("error_message") if "error_message" in runs.columns else F.lit(None)
    status = F.col("status") if "status" in runs.columns else F.lit(None)
    return runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(err.isin(list(ROW_COUNT_ERRORS))).alias("anomaly"),
        F.count_if(err.isin(list(NULL_SPIKE_ERRORS))).alias("spike"),
        F.count_if(err.isin(list(SCHEMA_DRIFT_ERRORS))).alias("drift"))


def grade_runs(counts: DataFrame, missing: int, keep: Sequence[str] = ()) -> DataFrame:
    """The five run checks of each row of counts, beside its ``keep`` columns."""
    counts = counts.withColumn("missing", F.lit(missing).cast("bigint"))
    return _rows(counts, "pipeline_logs", RUN_CHECKS, {
        "pipeline_failure_rate": ("failed", None), "row_count_anomaly": ("anomaly", None),
        "null_spike_pipeline": ("spike", None), "schema_drift": ("drift", "missing"),
        "freshness_failure": ("stale", None)}, keep)


def check_details() -> Column:
    """One sentence per check with the count and, for ratios, the percentage."""
    count_text = F.format_number(F.col("bad_record_count"), 0)
    pct = F.concat(F.format_number(F.col("observed_value") * 100, 2), F.lit("%"))
    ratio = F.concat(F.lit("Found "), count_text, F.lit(" records failing "),
                     F.col("check_name"), F.lit(" ("), pct, F.lit(" of rows)."))
    plain = F.concat(F.lit("Found "), count_text, F.lit(" records failing "),
                     F.col("check_name"), F.lit("."))
    return F.when(F.col("check_name").isin(list(RATIO_CHECKS)), ratio).otherwise(plain)


def quality_check_results(order_checks: DataFrame, run_checks: DataFrame,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten-row check table with details, stable ids and the run time."""
    rows = order_checks.unionByName(run_checks)
    result_id = F.md5(F.concat_ws("|", F.col("dataset_name"), F.col("check_name"), F.lit(as_of)))
    return rows.select(*CHECK_COLUMNS, check_details().alias("details"),
                       result_id.alias("result_id"),
                       as_timestamp(as_of).alias("run_timestamp"),
                       as_of_date(as_of).alias("run_date"))
