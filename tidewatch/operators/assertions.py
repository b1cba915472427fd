"""Table assertions: each returns the violating rows (none means pass), and a
report that runs a whole suite with one aggregate per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import ACCEPTED_CURRENCIES
from tidewatch.operators.combine import union_all


def assert_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1))


def assert_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def assert_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Non-NULL values outside the accepted list, with their count."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("count")))


def assert_min_row_count(df: DataFrame, threshold: int = 100) -> DataFrame:
    """One ``row_count`` row when the table has fewer than ``threshold`` rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") < threshold)


def assert_no_impossible_travel(df: DataFrame, user: str = "user_email",
                                location: str = "region", ts: str = "event_time") -> DataFrame:
    """Users seen in several locations whose whole history spans under an hour."""
    span = F.unix_timestamp(F.max(ts)) - F.unix_timestamp(F.min(ts))
    return (df.filter(F.col(user).isNotNull()).groupBy(F.col(user).alias("user_email"))
            .agg(F.count_distinct(location).alias("location_count"),
                 span.alias("time_window_seconds"))
            .filter((F.col("location_count") > 1) & (F.col("time_window_seconds") < 3600))
            .select("user_email", "location_count",
                    F.col("time_window_seconds").cast("bigint").alias("time_window_seconds")))


@dataclass(frozen=True)
class Assertion:
    model: str
    column_name: str
    test: str
    values: tuple = ()
    threshold: int = 0


# The declared suite of the model tables.
MODEL_SUITE = (
    Assertion("valid_orders", "order_id", "unique"),
    Assertion("valid_orders", "order_id", "not_null"),
    Assertion("valid_orders", "amount", "not_null"),
    Assertion("valid_orders", "currency", "not_null"),
    Assertion("valid_orders", "created_at", "not_null"),
    Assertion("valid_orders", "currency", "accepted_values", values=ACCEPTED_CURRENCIES),
    Assertion("valid_orders", "*", "min_row_count", threshold=100),
    Assertion("flag_security_logs", "event_id", "unique"),
    Assertion("flag_security_logs", "event_id", "not_null"),
    Assertion("flag_security_logs", "user_email", "not_null"),
    Assertion("flag_admin_events", "admin_event_id", "unique"),
    Assertion("flag_admin_events", "admin_event_id", "not_null"),
    Assertion("security_alert_events", "event_id", "not_null"),
    Assertion("correlation_records", "confidence_score", "not_null"),
)


def _table_failures(df: DataFrame, model: str, suite: list[Assertion]) -> DataFrame:
    """Failure counts of all assertions on one table.

    Row-level tests share one aggregate; each uniqueness or accepted-values
    test adds one grouped aggregate (a shuffle on that column).
    """
    simple = [a for a in suite if a.test in ("not_null", "min_row_count")]
    parts = []
    if simple:
        aggs = []
        for a in simple:
            if a.test == "not_null":
                aggs.append(F.count_if(F.col(a.column_name).isNull()).alias(str(len(aggs))))
            else:
                aggs.append(F.when(F.count(F.lit(1)) < a.threshold, 1).otherwise(0)
                            .cast("bigint").alias(str(len(aggs))))
        row = df.agg(*aggs)
        parts.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(a.column_name).alias("column_name"), F.lit(a.test).alias("test"),
                     F.col(str(i)).cast("bigint").alias("failures"))
            for i, a in enumerate(simple)]))))
    for a in suite:
        if a.test == "unique":
            bad = assert_unique(df, a.column_name)
        elif a.test == "accepted_values":
            bad = assert_accepted_values(df, a.column_name, a.values)
        else:
            continue
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(a.column_name).alias("column_name"), F.lit(a.test).alias("test"),
            "failures"))
    return union_all(parts).withColumn("model", F.lit(model))


def assertion_report(tables: dict[str, DataFrame],
                     suite: tuple[Assertion, ...] = MODEL_SUITE) -> DataFrame:
    """Failures and pass/fail status of every assertion of the suite."""
    parts = []
    for model, df in tables.items():
        mine = [a for a in suite if a.model == model]
        if mine:
            parts.append(_table_failures(df, model, mine))
    out = union_all(parts)
    return out.select("model", "column_name", "test", "failures",
                      F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"))
