"""Column expressions shared by the operators (all built-in Spark functions)."""

from tidewatch.functions.predicates import (
    as_of_date,
    as_timestamp,
    epoch_seconds,
    flag_event,
    is_valid_currency,
    is_valid_timestamp,
    parse_time_text,
)
