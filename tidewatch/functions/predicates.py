"""Time parsing and row predicates as Column expressions.

They stay inside whole-stage code generation: regular expressions, casts and
comparisons only, no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.config import ACCEPTED_CURRENCIES, EARLIEST_VALID_TIME

# Text accepted as an event time: date, a space or T, then the time of day.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value: str) -> Column:
    """A timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text, read in the session zone."""
    return F.to_timestamp(F.lit(value), "yyyy-MM-dd HH:mm:ss")


def as_of_date(value: str) -> Column:
    """The date of an ``as_of`` time text."""
    return F.to_date(as_timestamp(value))


def parse_time_text(c: Column | str) -> Column:
    """Parse landed time text; anything but a real date-time gives NULL.

    Surrounding spaces (U+0020 only) are ignored; ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-ddTHH:mm:ss`` are accepted; impossible dates such as month 13
    or February 30 give NULL rather than an error.
    """
    text = F.trim(_col(c))
    return F.when(
        text.rlike(TIME_TEXT_PATTERN),
        F.try_to_timestamp(F.translate(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_timestamp(_col(c))


def is_valid_timestamp(c: Column | str, as_of: str) -> Column:
    """Not NULL and between 2020-01-01 and ``as_of``, both inclusive."""
    ts = _col(c)
    return ts.isNotNull() & (ts >= as_timestamp(EARLIEST_VALID_TIME)) & (ts <= as_timestamp(as_of))


def is_valid_currency(c: Column | str, allowed: Iterable[str] = ACCEPTED_CURRENCIES) -> Column:
    """Membership in the accepted list; NULL input gives NULL."""
    return _col(c).isin(list(allowed))


def flag_event(c: Column | str, value: str) -> Column:
    """Exact equality that is FALSE, never NULL, for a NULL input."""
    return _col(c).eqNullSafe(F.lit(value))
