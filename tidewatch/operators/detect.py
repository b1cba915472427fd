"""Security alert rules.

One shape, five rules: take the events a rule looks at, key them by (rule,
user, region, service), count them and take the first and last time, then
derive the rule's id, severity, confidence and description.  Grouped
aggregates run a partial aggregate before the shuffle, so a user with a third
of all events sends one partial row per input partition, not its events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp

ALERT_COLUMNS = ("alert_id", "alert_type", "user_email", "region", "severity",
                 "confidence_score", "description", "event_count", "first_seen", "last_seen",
                 "detected_at")
ALERT_KEYS = ("alert_type", "user_email", "region", "target_service")


@dataclass(frozen=True)
class AlertRule:
    alert_type: str
    id_prefix: str
    severity: str
    confidence: float


# The five rules: alert type, id prefix, severity and confidence.
BRUTE_FORCE = AlertRule("brute_force", "BF_", "high", 0.90)
IMPOSSIBLE_TRAVEL = AlertRule("impossible_travel", "IT_", "critical", 0.95)
PRIVILEGE_ESCALATION = AlertRule("privilege_escalation", "PE_", "critical", 0.92)
LARGE_EXPORT = AlertRule("large_data_export", "LDE_", "high", 0.85)
CONFIG_CHANGE = AlertRule("suspicious_config_change", "CC_", "high", 0.80)
LABEL_RULES = (BRUTE_FORCE, IMPOSSIBLE_TRAVEL, PRIVILEGE_ESCALATION, LARGE_EXPORT)
ALL_RULES = LABEL_RULES + (CONFIG_CHANGE,)


def rule_events(flagged: DataFrame, rules=LABEL_RULES) -> DataFrame:
    """Labelled security events keyed for their rule (region ``multiple`` for travel)."""
    t = F.col("event_type")
    return flagged.filter(t.isin([r.alert_type for r in rules])).select(
        t.alias("alert_type"), "user_email",
        F.when(t == IMPOSSIBLE_TRAVEL.alert_type, F.lit("multiple")).otherwise(F.col("region"))
        .alias("region"), F.lit(None).cast("string").alias("target_service"), "event_time")


def config_change_events(flagged_admin: DataFrame) -> DataFrame:
    """Configuration changes (either spelling of the action) keyed for their rule."""
    changed = (F.col("action") == "config_changed") | F.col("is_config_change")
    return flagged_admin.filter(changed).select(
        F.lit(CONFIG_CHANGE.alert_type).alias("alert_type"),
        F.col("admin_user").alias("user_email"), "region", "target_service", "event_time")


def count_events(events: DataFrame) -> DataFrame:
    """Event count, first and last time per alert key (no time window)."""
    return events.groupBy(*ALERT_KEYS).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def _by_rule(column: Column, values: dict[str, object]) -> Column:
    out = F.lit(None)
    for alert_type, value in values.items():
        out = F.when(column == alert_type, F.lit(value)).otherwise(out)
    return out


def finish_alerts(counts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Alert rows (plus ``target_service``) from per-key counts of any of the rules."""
    a, user, region = F.col("alert_type"), F.col("user_email"), F.col("region")
    service = F.col("target_service")
    prefix = _by_rule(a, {r.alert_type: r.id_prefix for r in ALL_RULES})
    alert_id = (F.when(a == IMPOSSIBLE_TRAVEL.alert_type, F.concat(prefix, user))
                .when(a == CONFIG_CHANGE.alert_type, F.concat(prefix, user, F.lit("_"), service))
                .otherwise(F.concat(prefix, user, F.lit("_"), region)))
    description = (
        F.when(a == BRUTE_FORCE.alert_type, F.format_string(
            "%d brute force login attempts against %s in %s", F.col("event_count"), user, region))
        .when(a == IMPOSSIBLE_TRAVEL.alert_type, F.format_string(
            "Sign-ins of %s from distant regions too close in time", user))
        .when(a == PRIVILEGE_ESCALATION.alert_type,
              F.format_string("Privilege escalation by %s", user))
        .when(a == LARGE_EXPORT.alert_type, F.format_string("Large data export by %s", user))
        .otherwise(F.format_string("Configuration of %s changed by %s", service, user)))
    return counts.select(
        alert_id.alias("alert_id"), "alert_type", "user_email", "region",
        _by_rule(a, {r.alert_type: r.severity for r in ALL_RULES}).alias("severity"),
        _by_rule(a, {r.alert_type: r.confidence for r in ALL_RULES}).cast("double")
        .alias("confidence_score"),
        description.alias("description"), "event_count", "first_seen", "last_seen",
        as_timestamp(as_of).alias("detected_at"), "target_service")


def _one_rule(flagged: DataFrame, rule: AlertRule, as_of: str) -> DataFrame:
    return finish_alerts(count_events(rule_events(flagged, (rule,))), as_of).select(
        *ALERT_COLUMNS)


def detect_brute_force(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per user and region with events labelled brute force."""
    return _one_rule(flagged, BRUTE_FORCE, as_of)


def detect_impossible_travel(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per user with impossible-travel events; region is reported as multiple."""
    return _one_rule(flagged, IMPOSSIBLE_TRAVEL, as_of)


def detect_privilege_escalation(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per user and region with privilege escalations."""
    return _one_rule(flagged, PRIVILEGE_ESCALATION, as_of)


def detect_large_export(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per user and region with large data exports."""
    return _one_rule(flagged, LARGE_EXPORT, as_of)


def detect_config_change(flagged_admin: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per administrator, target service and region with configuration changes."""
    return finish_alerts(count_events(config_change_events(flagged_admin)), as_of)


def label_alerts(flagged: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The four label rules in one pass: one filter, one aggregate, one shuffle."""
    return finish_alerts(count_events(rule_events(flagged)), as_of).select(*ALERT_COLUMNS)


def all_alerts(flagged: DataFrame, flagged_admin: DataFrame,
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The alerts table: the rows of all five rules on their eleven shared columns.

    The four label rules share one scan and aggregate (:func:`label_alerts`);
    the config-change rule reads the admin table.
    """
    return label_alerts(flagged, as_of).unionByName(
        detect_config_change(flagged_admin, as_of).select(*ALERT_COLUMNS))
