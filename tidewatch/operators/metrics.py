"""Headline figures and table audits, each one aggregate over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF, FRESHNESS_LIMITS
from tidewatch.functions import as_timestamp
from tidewatch.operators.staging import SECURITY_FLAGS


def alert_metrics(alert_events: DataFrame) -> DataFrame:
    """Total served alert events and the count carrying each suspicious flag."""
    names = {"is_brute_force": "brute_force_alerts", "is_escalation": "escalation_alerts",
             "is_impossible_travel": "impossible_travel_alerts",
             "is_large_export": "large_export_alerts",
             "is_token_rotation": "token_rotation_alerts"}
    return alert_events.agg(F.count(F.lit(1)).alias("total_alerts"), *[
        F.count_if(F.col(flag)).alias(names[flag]) for flag, _ in SECURITY_FLAGS])


def correlation_metrics(corr: DataFrame) -> DataFrame:
    """Total, high-confidence and per-type counts and mean confidence of all correlations."""
    return corr.agg(
        F.count(F.lit(1)).alias("total_correlations"),
        F.count_if(F.col("confidence_score") >= 0.9).alias("high_confidence"),
        F.count_if(F.col("correlation_type") == "security_to_pipeline")
        .alias("security_to_pipeline"),
        F.count_if(F.col("correlation_type") == "lateral_movement").alias("lateral_movement"),
        F.avg("confidence_score").alias("avg_confidence"))


def quality_flag_metrics(flags: DataFrame) -> DataFrame:
    """Total flagged orders and counts of ok, suspicious and negative amounts."""
    q = F.col("quality_flag")
    return flags.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.count_if(q == "ok").alias("ok_orders"),
                     F.count_if(q == "suspicious_amount").alias("suspicious_orders"),
                     F.count_if(q == "negative_amount").alias("negative_orders"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequencies of the non-NULL values of each column, as (dimension, value, row_count).

    One pass: every row is exploded to one (dimension, value) pair per column
    and all counts come from one grouped aggregate.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"),
                                         F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("row_count")))


def alert_value_counts(alert_events: DataFrame) -> DataFrame:
    """Alert event frequencies by event type and by region."""
    return value_counts(alert_events, ["event_type", "region"])


def timeline_metrics(timeline: DataFrame) -> DataFrame:
    """Events, distinct event types and high-severity events of a timeline."""
    return timeline.agg(F.count(F.lit(1)).alias("total_events"),
                        F.count_distinct("event_type").alias("event_types"),
                        F.count_if(F.col("severity") == "high").alias("high_severity_events"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named table (one aggregate per table, unioned)."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("table_name"), "record_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingestion_audit(landed: dict[str, DataFrame]) -> DataFrame:
    """Per landed feed: rows, first and last landing time and distinct landed files."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"),
                    F.min("landed_at").alias("first_ingested_at"),
                    F.max("landed_at").alias("last_ingested_at"),
                    F.count_distinct("source_file").alias("source_file_count"))
             .select(F.lit(name).alias("dataset_name"), "*")
             for name, df in landed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(landed: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
                     limits: tuple[tuple[str, int, int], ...] = FRESHNESS_LIMITS) -> DataFrame:
    """Freshness grade of each landed feed at ``as_of`` against its warn and error ages."""
    now = as_timestamp(as_of)
    parts = []
    for name, warn, error in limits:
        df = landed[name]
        latest = df.filter(F.col("landed_at") <= now).agg(
            F.max("landed_at").alias("max_loaded_at"))
        age = (F.unix_timestamp(now) - F.unix_timestamp("max_loaded_at")) / F.lit(3600.0)
        status = (F.when(F.col("max_loaded_at").isNull(), "error")
                  .when(F.col("age_hours") > error, "error")
                  .when(F.col("age_hours") > warn, "warn").otherwise("pass"))
        parts.append(latest.select(F.lit(name).alias("source_name"), "max_loaded_at",
                                   age.alias("age_hours"))
                     .withColumns({"warn_after_hours": F.lit(warn),
                                   "error_after_hours": F.lit(error)})
                     .withColumn("status", status))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
