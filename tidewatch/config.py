"""Rule values shared by the jobs.

The values below fix the business rules: accepted currencies, event labels
raised by the security detectors, error classes of the job runs and the
grading thresholds. They are plain data so that a caller can pass other
values to the operators that take them as parameters.
"""

from __future__ import annotations

# Default "now" of a run: all event times of the May 2026 feeds lie before it.
DEFAULT_AS_OF = "2026-06-01 00:00:00"

# Earliest plausible event time accepted by the model layer.
EARLIEST_VALID_TIME = "2020-01-01 00:00:00"

# Currencies accepted by the order checks.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "INR")

# Security event labels and the flag column each one sets, in report order.
SECURITY_FLAGS = (
    ("is_brute_force", "brute_force"),
    ("is_escalation", "privilege_escalation"),
    ("is_impossible_travel", "impossible_travel"),
    ("is_large_export", "large_data_export"),
    ("is_token_rotation", "api_token_rotation"),
)

# Admin actions and the flag column each one sets.
ADMIN_FLAGS = (
    ("is_config_change", "config_change"),
    ("is_escalation", "privilege_escalation"),
    ("is_user_deletion", "user_deletion"),
)

# Run error messages that mark each class of data problem.
ROW_COUNT_ERRORS = ("row_count_anomaly_detected",)
NULL_SPIKE_ERRORS = ("null_spike_detected", "minor_null_spike_detected")
SCHEMA_DRIFT_ERRORS = ("schema_mismatch_detected", "missing_required_column")

# Columns the schema-drift check expects in the orders and runs tables.
EXPECTED_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "amount", "currency", "region", "created_at",
)
EXPECTED_RUN_COLUMNS = (
    "run_id", "pipeline_name", "status", "start_time", "end_time",
    "duration_seconds", "records_processed",
)

# Hours after which a job without a new run counts as stale.
STALE_RUN_HOURS = 6

# Source freshness limits: feed -> (warn hours, error hours).
FRESHNESS_LIMITS = (
    ("orders", 6, 24),
    ("security_logs", 1, 6),
    ("admin_events", 2, 12),
    ("pipeline_logs", 1, 6),
)

# Failure cause classes of the run triage, by error message.
FAILURE_CAUSES = (
    ("access", ("s3_access_denied",)),
    ("schema", ("schema_mismatch_detected", "missing_required_column", "invalid_timestamp_format")),
    ("token", ("api_token_expired",)),
    ("data_quality", ("negative_amount_threshold_exceeded", "null_spike_detected",
                      "row_count_anomaly_detected")),
    ("infrastructure", ("database_connection_timeout", "job_cluster_startup_failed")),
)

# Jobs whose failures are always critical in the triage.
CRITICAL_JOBS = ("orders-pipeline", "payments-pipeline")
