"""Staged, validated and flagged model tables.

Staging types the landed text without trimming or de-duplicating; the model
layer then keeps plausible rows and adds boolean flags.  These are the tables
that detection, correlation and serving read.  They are deliberately separate
from the cleaned silver tables of :mod:`tidewatch.operators.cleanse`, which
keep negative amounts for the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import ACCEPTED_CURRENCIES, ADMIN_FLAGS, DEFAULT_AS_OF, SECURITY_FLAGS
from tidewatch.functions import as_timestamp, flag_event, is_valid_timestamp, parse_time_text
from tidewatch.sources.feeds import with_absent_columns

SECURITY_FLAG_COLUMNS = tuple(name for name, _ in SECURITY_FLAGS)


def text_to_boolean(c, trim: bool = True):
    """``true``/``false`` text in any case to a boolean, anything else NULL."""
    v = F.lower(F.trim(F.col(c)) if trim else F.col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def stage_orders(orders: DataFrame) -> DataFrame:
    """Typed orders: decimal amount, upper-case currency, parsed times; NULL ids dropped.

    A column that the feed lacks counts as full of NULLs.
    """
    return with_absent_columns(orders, "order_feed").filter(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "service_name", "order_status",
        F.col("amount").try_cast("decimal(18,2)").alias("amount"),
        F.upper("currency").alias("currency"),
        "region",
        parse_time_text("created_at").alias("created_at"),
        parse_time_text("updated_at").alias("updated_at"),
        "payment_method",
        F.col("is_priority_order").cast("boolean").alias("is_priority_order"),
    )


def stage_security_logs(logs: DataFrame) -> DataFrame:
    """Typed security events with parsed time and boolean success; NULL ids dropped."""
    return logs.filter(F.col("event_id").isNotNull()).select(
        "event_id", "event_type", "user_email", "source_ip", "region",
        parse_time_text("event_time").alias("event_time"),
        text_to_boolean("success").alias("success"),
    )


def stage_admin_events(admin: DataFrame) -> DataFrame:
    """Typed admin events with parsed time; NULL ids dropped."""
    return admin.filter(F.col("admin_event_id").isNotNull()).select(
        "admin_event_id", "admin_user", "action", "target_service", "region",
        parse_time_text("event_time").alias("event_time"),
    )


def valid_orders(staged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged orders with a plausible time, an accepted currency and a positive amount."""
    keep = (is_valid_timestamp("created_at", as_of)
            & F.col("currency").isin(list(ACCEPTED_CURRENCIES))
            & (F.col("amount") > 0)
            & F.col("order_id").isNotNull())
    return staged.filter(keep)


def flag_security_logs(staged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Plausibly timed security events with the five suspicious-label flags."""
    kept = staged.filter(is_valid_timestamp("event_time", as_of))
    return kept.withColumns({name: flag_event("event_type", label)
                             for name, label in SECURITY_FLAGS})


def flag_admin_events(staged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Plausibly timed admin events with config-change, escalation and deletion flags."""
    kept = staged.filter(is_valid_timestamp("event_time", as_of))
    return kept.withColumns({name: flag_event("action", label) for name, label in ADMIN_FLAGS})


def order_quality_flags(valid: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One quality flag per valid order: non-positive, suspicious (> 10,000) or ok."""
    flag = (F.when(F.col("amount") <= 0, "negative_amount")
            .when(F.col("amount") > 10000, "suspicious_amount")
            .otherwise("ok"))
    return valid.select("order_id", "amount", "currency", "created_at",
                        flag.alias("quality_flag"), as_timestamp(as_of).alias("checked_at"))


def security_alert_events(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Flagged security events carrying at least one suspicious flag."""
    any_flag = F.col(SECURITY_FLAG_COLUMNS[0])
    for name in SECURITY_FLAG_COLUMNS[1:]:
        any_flag = any_flag | F.col(name)
    return flagged.filter(any_flag).withColumn("alert_generated_at", as_timestamp(as_of))
