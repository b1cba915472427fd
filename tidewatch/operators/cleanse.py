"""Cleaning of the landed feeds into the silver layer.

Each cleaner parses the event time, drops rows with an invalid time or a
missing required field, keeps one row per id (the latest landed copy) and
normalises enum text.  The rejected-row counts are taken by one fused
aggregate per feed (:func:`feed_profile`), so grading a feed never needs more
than one extra pass over it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_of_date, as_timestamp, parse_time_text
from tidewatch.operators.staging import text_to_boolean


@dataclass(frozen=True)
class CleaningRule:
    """How one feed is cleaned.

    The first present column of ``time_candidates`` is parsed as the event
    time (output under the first candidate's name); with none present every
    row is kept and counted under ``missing_time_rule``.  Required columns
    are checked only where they exist.  The first present column of
    ``key_candidates`` is the de-duplication key, else the whole row.
    """

    dataset: str
    time_candidates: tuple[str, ...]
    time_rule: str
    missing_time_rule: str
    required: tuple[str, ...]
    key_candidates: tuple[str, ...]
    lower: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()

    @property
    def time_column(self) -> str:
        return self.time_candidates[0]

    @property
    def key(self) -> str:
        return self.key_candidates[0]


# Candidate event-time columns, required fields and keys of each landed feed.
ORDERS = CleaningRule(
    "orders", ("created_at", "order_timestamp", "event_timestamp", "timestamp", "order_time"),
    "invalid_or_missing_timestamp", "missing_timestamp_column", ("order_id", "customer_id"),
    ("order_id",), lower=("order_status", "region"), upper=("currency",))
SECURITY_LOGS = CleaningRule(
    "security_logs",
    ("event_time", "event_timestamp", "timestamp", "login_timestamp", "created_at"),
    "invalid_or_missing_timestamp", "missing_timestamp_column",
    ("event_id", "user_email", "source_ip"), ("event_id",), lower=("event_type", "region"))
ADMIN_EVENTS = CleaningRule(
    "admin_events",
    ("event_time", "event_timestamp", "admin_event_timestamp", "timestamp", "created_at"),
    "invalid_or_missing_timestamp", "missing_timestamp_column",
    ("admin_event_id", "admin_user", "action"), ("admin_event_id", "event_id"),
    lower=("action", "target_service", "region"))
PIPELINE_LOGS = CleaningRule(
    "pipeline_logs", ("start_time",), "invalid_or_missing_start_time",
    "missing_start_time_column", ("run_id", "pipeline_name"), ("run_id",),
    lower=("status", "pipeline_name", "region", "trigger_type", "error_message"))

RULES = {r.dataset: r for r in (ORDERS, SECURITY_LOGS, ADMIN_EVENTS, PIPELINE_LOGS)}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; spaces, ``-`` and ``.`` become ``_``."""
    names = []
    for name in df.columns:
        n = name.strip().lower()
        for ch in (" ", "-", "."):
            n = n.replace(ch, "_")
        names.append(n)
    return df.toDF(*names)


def _first_present(df: DataFrame, candidates: tuple[str, ...]) -> str | None:
    return next((c for c in candidates if c in df.columns), None)


def resolve_event_time(df: DataFrame, rule: CleaningRule) -> Column | None:
    """The parsed event time of the first candidate column present, or None."""
    found = _first_present(df, rule.time_candidates)
    return parse_time_text(found) if found else None


def _passes(df: DataFrame, rule: CleaningRule) -> Column:
    t = resolve_event_time(df, rule)
    ok = t.isNotNull() if t is not None else F.lit(True)
    for c in rule.required:
        if c in df.columns:
            ok = ok & F.col(c).isNotNull()
    return ok


def latest_first(df: DataFrame, key: str) -> WindowSpec:
    """A window over the copies of each ``key``, the one that counts first."""
    lineage = [F.col(c).desc_nulls_last() for c in ("landed_at", "source_file")
               if c in df.columns]
    rest = [F.col(c).asc_nulls_last() for c in df.columns
            if c not in (key, "landed_at", "source_file") and not c.startswith("_")]
    return Window.partitionBy(key).orderBy(*lineage, *rest)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the latest ``landed_at``, then the greatest ``source_file``.

    Copies still tied are ordered by their other columns, so the survivor
    does not depend on partitioning.  A ranking window filtered to rank 1;
    Spark plans it with a partial per-partition group limit before the
    shuffle, so repeated copies are dropped map-side.  Keys are ids, so no
    key is hot.
    """
    return (df.withColumn("_rank", F.row_number().over(latest_first(df, key)))
            .filter(F.col("_rank") == 1).drop("_rank"))


def deduplicate(df: DataFrame, key_candidates: tuple[str, ...]) -> DataFrame:
    """One row per the first present key column (latest landed copy), else distinct rows."""
    key = _first_present(df, key_candidates)
    return latest_per_key(df, key) if key else df.dropDuplicates()


def _clean(df: DataFrame, rule: CleaningRule, as_of: str) -> DataFrame:
    return clean_copies(df, rule, lambda kept: deduplicate(kept, rule.key_candidates)).withColumns({
        "silver_load_timestamp": as_timestamp(as_of),
        "silver_load_date": as_of_date(as_of),
    })


def clean_copies(df: DataFrame, rule: CleaningRule,
                 choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows with a valid time and the required fields, standardized; ``choose`` picks the copies."""
    df = normalize_columns(df)
    t = resolve_event_time(df, rule)
    kept = df.withColumn("_time", t if t is not None else F.lit(None).cast("timestamp"))
    if t is not None:
        kept = kept.filter(F.col("_time").isNotNull())
    for c in rule.required:
        if c in df.columns:
            kept = kept.filter(F.col(c).isNotNull())
    kept = choose(kept)
    kept = kept.withColumn(rule.time_column, F.col("_time")).drop("_time")
    changes = {c: F.lower(F.trim(c)) for c in rule.lower if c in df.columns}
    changes.update({c: F.upper(F.trim(c)) for c in rule.upper if c in df.columns})
    return kept.withColumns(changes)


def _select(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns in order; a column the feed lacks comes out as NULL text."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in columns])


def clean_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver orders: valid creation time, ids present, one row per order; negatives kept."""
    out = _clean(orders, ORDERS, as_of)
    if "updated_at" in out.columns:
        out = out.withColumn("updated_at", parse_time_text("updated_at"))
    return _select(out, ["order_id", "customer_id", "service_name", "order_status", "amount",
                         "currency", "region", "created_at", "updated_at", "payment_method",
                         "is_priority_order", "silver_load_timestamp", "silver_load_date"])


def clean_security_logs(logs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver security events: valid time, required fields, one row per event id."""
    out = _clean(logs, SECURITY_LOGS, as_of)
    if "success" in out.columns:
        out = out.withColumn("success", text_to_boolean("success", trim=False))
    return _select(out, ["event_id", "event_type", "user_email", "source_ip", "region",
                         "event_time", "success", "risk_score", "device_type",
                         "silver_load_timestamp", "silver_load_date"])


def clean_admin_events(admin: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver admin events: valid time, required fields, one row per admin event id."""
    out = _clean(admin, ADMIN_EVENTS, as_of)
    return _select(out, ["admin_event_id", "admin_user", "action", "target_service", "region",
                         "event_time", "change_summary", "risk_level", "source_ip",
                         "silver_load_timestamp", "silver_load_date"])


def clean_run_logs(runs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver job runs: valid start time, ids present, one row per run, integer counts."""
    out = _clean(runs, PIPELINE_LOGS, as_of)
    casts = {"end_time": parse_time_text("end_time"),
             "duration_seconds": F.col("duration_seconds").try_cast("int"),
             "records_processed": F.col("records_processed").try_cast("bigint")}
    out = out.withColumns({c: e for c, e in casts.items() if c in out.columns})
    return _select(out, ["run_id", "pipeline_name", "region", "status", "start_time", "end_time",
                         "duration_seconds", "records_processed", "error_message", "trigger_type",
                         "silver_load_timestamp", "silver_load_date"])


def feed_profile(df: DataFrame, rule: CleaningRule) -> DataFrame:
    """One row of cleaning counts for a landed feed, in a single aggregate.

    ``rows`` counts everything landed; the time and ``missing_*`` counts are
    taken before any drop (a feed without a time column counts every row
    under the rule's missing-column name); ``kept`` counts rows passing all
    rules and ``distinct_kept`` their distinct keys, the silver row count.
    """
    df = normalize_columns(df)
    t = resolve_event_time(df, rule)
    passes = _passes(df, rule)
    time_count = (F.count_if(t.isNull()).alias(rule.time_rule) if t is not None
                  else F.count(F.lit(1)).alias(rule.missing_time_rule))
    aggs = [F.count(F.lit(1)).alias("rows"), time_count]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"missing_{c}")
             for c in rule.required if c in df.columns]
    key = _first_present(df, rule.key_candidates)
    distinct = F.when(passes, F.col(key)) if key else F.when(passes, F.struct(*df.columns))
    aggs += [F.count_if(passes).alias("kept"), F.count_distinct(distinct).alias("distinct_kept")]
    return df.agg(*aggs).withColumn("dataset_name", F.lit(rule.dataset))


def profile_rules(df: DataFrame, rule: CleaningRule) -> list[str]:
    """The rule names :func:`feed_profile` reports for this feed, in order."""
    df = normalize_columns(df)
    time_rule = rule.time_rule if resolve_event_time(df, rule) is not None else (
        rule.missing_time_rule)
    return [time_rule] + [f"missing_{c}" for c in rule.required if c in df.columns] + [
        "duplicate_records_removed"]


def bad_records_summary(feeds: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rejected-row counts per dataset and cleaning rule, zero counts included.

    ``feeds`` maps dataset name (orders, security_logs, admin_events,
    pipeline_logs) to the landed feed.
    """
    parts = []
    for dataset, df in feeds.items():
        rule = RULES[dataset]
        prof = feed_profile(df, rule).withColumn(
            "duplicate_records_removed", F.col("kept") - F.col("distinct_kept"))
        rules = profile_rules(df, rule)
        parts.append(prof.select("dataset_name", F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule_failed"),
                     F.col(r).cast("bigint").alias("bad_record_count")) for r in rules]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns({"summary_created_at": as_timestamp(as_of),
                            "summary_created_date": as_of_date(as_of)})


def layer_reconciliation(feeds: dict[str, DataFrame]) -> DataFrame:
    """Bronze and silver row counts per dataset and the number of rows cleaning removed."""
    parts = [feed_profile(df, RULES[d]).select(
        "dataset_name", F.col("rows").alias("bronze_count"),
        F.col("distinct_kept").alias("silver_count")) for d, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("records_removed", F.col("bronze_count") - F.col("silver_count"))
