"""Data contracts, quarantine of bad rows and profile drift between loads."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.config import ACCEPTED_CURRENCIES, DEFAULT_AS_OF
from tidewatch.functions import as_timestamp, is_valid_timestamp, parse_time_text
from tidewatch.functions.predicates import TIME_TEXT_PATTERN
from tidewatch.operators.assertions import assert_unique
from tidewatch.operators.combine import union_all
from tidewatch.sources.feeds import with_absent_columns


def quarantine_bad_rows(orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                        currencies: tuple[str, ...] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Every landed order with the ordered list of rules it breaks.

    Good rows have an empty list.  The rules are evaluated as one array of
    conditional literals, so the split costs one pass and no shuffle.  A column that
    the feed lacks counts as full of NULLs.
    """
    orders = with_absent_columns(orders, "order_feed")
    created = parse_time_text("created_at")
    currency = F.upper(F.trim("currency"))
    rules = F.array_compact(F.array(
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id")),
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id")),
        F.when(created.isNull(), F.lit("invalid_created_at")),
        F.when(created.isNotNull() & ~is_valid_timestamp(created, as_of),
               F.lit("created_at_out_of_range")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(F.col("amount") <= 0, F.lit("non_positive_amount")),
        F.when(F.col("currency").isNull() | ~currency.isin(list(currencies)),
               F.lit("invalid_currency"))))
    return orders.withColumn("failed_rules", rules).withColumn(
        "quarantined", F.size("failed_rules") > 0)


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the rule columns, quarantined rows with their rules)."""
    good = checked.filter(~F.col("quarantined")).drop("failed_rules", "quarantined")
    return good, checked.filter(F.col("quarantined"))


def _null_profile(df: DataFrame, side: str) -> DataFrame:
    """(column_name, <side>_nulls, <side>_rows) from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    return row.select(F.col("_rows").alias(f"{side}_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias(f"{side}_nulls"))
        for i, c in enumerate(df.columns)])))


def _types(spark: SparkSession, df: DataFrame, side: str) -> DataFrame:
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField(f"{side}_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def profile_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Added, missing and retyped columns, null-rate change and row counts.

    Null counts come from one aggregate per side; the per-column tables have
    one row per column, so their join is schema-sized.
    """
    spark = baseline.sparkSession
    b = _types(spark, baseline, "baseline").join(
        _null_profile(baseline, "baseline"), "column_name", "left")
    c = _types(spark, current, "current").join(
        _null_profile(current, "current"), "column_name", "left")
    rows_b = baseline.agg(F.count(F.lit(1))).scalar()
    rows_c = current.agg(F.count(F.lit(1))).scalar()
    j = b.join(c, "column_name", "full_outer")

    def rate(side: str, rows):
        return F.when(F.col(f"{side}_type").isNull(), F.lit(None).cast("double")).when(
            rows == 0, F.lit(0.0)).otherwise(F.col(f"{side}_nulls") / rows)

    change = (F.when(F.col("baseline_type").isNull(), "added")
              .when(F.col("current_type").isNull(), "missing")
              .when(F.col("baseline_type") != F.col("current_type"), "retyped")
              .otherwise("same"))
    out = j.select("column_name", change.alias("change"), "baseline_type", "current_type",
                   rate("baseline", rows_b).alias("baseline_null_rate"),
                   rate("current", rows_c).alias("current_null_rate"),
                   rows_b.cast("bigint").alias("baseline_rows"),
                   rows_c.cast("bigint").alias("current_rows"))
    return out.withColumn("null_rate_change",
                          F.col("current_null_rate") - F.col("baseline_null_rate")).select(
        "column_name", "change", "baseline_type", "current_type", "baseline_null_rate",
        "current_null_rate", "null_rate_change", "baseline_rows", "current_rows")


@dataclass(frozen=True)
class DataContract:
    """What a feed promises: types, required, unique and allowed values,
    row-level constraints (SQL expressions), freshness and a row floor."""

    dataset: str
    types: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    constraints: dict[str, str] = field(default_factory=dict)
    freshness_column: str | None = None
    max_age_hours: float | None = None
    min_rows: int = 1


# Contracts of the landed feeds.
FEED_CONTRACTS = {
    "order_feed": DataContract(
        "order_feed",
        types={"order_id": "string", "customer_id": "string", "amount": "double",
               "currency": "string", "created_at": "string", "landed_at": "timestamp"},
        required=("order_id", "customer_id", "created_at"), unique=("order_id",),
        allowed={"currency": ACCEPTED_CURRENCIES},
        constraints={"amount_positive": "amount > 0",
                     "created_at_is_time": f"created_at IS NULL OR trim(created_at) RLIKE "
                                           f"'{TIME_TEXT_PATTERN}'"},
        freshness_column="landed_at", max_age_hours=24, min_rows=100),
    "security_logs": DataContract(
        "security_logs",
        types={"event_id": "string", "user_email": "string", "source_ip": "string",
               "event_time": "string", "risk_score": "int", "landed_at": "timestamp"},
        required=("event_id", "user_email", "source_ip", "event_time"), unique=("event_id",),
        allowed={"region": ("us-east-1", "us-west-2", "eu-west-1", "ap-south-1")},
        constraints={"risk_score_range": "risk_score BETWEEN 0 AND 100"},
        freshness_column="landed_at", max_age_hours=6, min_rows=100),
    "admin_events": DataContract(
        "admin_events",
        types={"admin_event_id": "string", "admin_user": "string", "action": "string",
               "event_time": "string", "landed_at": "timestamp"},
        required=("admin_event_id", "admin_user", "action"), unique=("admin_event_id",),
        allowed={"risk_level": ("low", "medium", "high", "critical")},
        freshness_column="landed_at", max_age_hours=12, min_rows=10),
    "pipeline_logs": DataContract(
        "pipeline_logs",
        types={"run_id": "string", "pipeline_name": "string", "status": "string",
               "start_time": "string", "duration_seconds": "int",
               "records_processed": "bigint", "landed_at": "timestamp"},
        required=("run_id", "pipeline_name", "start_time"), unique=("run_id",),
        allowed={"status": ("success", "failed", "warning")},
        constraints={"duration_non_negative": "duration_seconds >= 0"},
        freshness_column="landed_at", max_age_hours=6, min_rows=100),
}


def validate_contract(df: DataFrame, contract: DataContract, as_of: str = DEFAULT_AS_OF,
                      types: dict[str, str] | None = None) -> DataFrame:
    """One row per contract term: (dataset, check, column_name, failures, status).

    Types are checked against ``types``, those that the landed files have, or by
    default the schema of ``df``; row-level terms share one aggregate; each unique
    column adds one grouped aggregate.  A term on an absent column fails.
    """
    spark = df.sparkSession
    actual = types or {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for name in {*contract.types, *contract.required, *contract.unique} - {*df.columns}:
        df = df.withColumn(name, F.lit(None).cast(contract.types.get(name, "string")))
    meta = [("type", c, 0 if actual.get(c) == t else 1) for c, t in contract.types.items()]
    parts = [spark.createDataFrame(meta, "check string, column_name string, failures bigint")]
    aggs, labels = [F.count(F.lit(1)).alias("rows")], []
    for c in contract.required:
        labels.append(("required", c))
        aggs.append(F.count_if(F.col(c).isNull()) if c in actual else F.count(F.lit(1)))
    for c, values in contract.allowed.items():
        labels.append(("allowed_values", c))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))
                    if c in actual else F.lit(0))
    for name, cond in contract.constraints.items():
        labels.append(("constraint", name))
        aggs.append(F.count_if(~F.coalesce(F.expr(cond), F.lit(True))))
    if contract.freshness_column:
        labels.append(("freshness", contract.freshness_column))
        age = (F.unix_timestamp(as_timestamp(as_of))
               - F.unix_timestamp(F.max(contract.freshness_column))) / 3600.0
        aggs.append(F.when(F.max(contract.freshness_column).isNull()
                           | (age > contract.max_age_hours), 1).otherwise(0))
    row = df.agg(*[a.alias(f"_{i}") if i else a for i, a in enumerate(aggs)])
    structs = [F.struct(F.lit(k).alias("check"), F.lit(c).alias("column_name"),
                        F.col(f"_{i + 1}").cast("bigint").alias("failures"))
               for i, (k, c) in enumerate(labels)]
    structs.append(F.struct(F.lit("min_rows").alias("check"), F.lit("*").alias("column_name"),
                            F.when(F.col("rows") < contract.min_rows, 1).otherwise(0)
                            .cast("bigint").alias("failures")))
    parts.append(row.select(F.inline(F.array(*structs))))
    for c in contract.unique:
        parts.append(assert_unique(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("check"), F.lit(c).alias("column_name"), "failures"))
    out = union_all(parts)
    return out.select(F.lit(contract.dataset).alias("dataset"), "check", "column_name",
                      "failures",
                      F.when(F.col("failures") > 0, "fail").otherwise("pass").alias("status"))
