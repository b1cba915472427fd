"""Type-2 history of flagged security events, point-in-time reads and diffs.

``scd2_merge`` is one daily run: the open versions are full-outer-joined to
the run's source on the key; a new key opens a version, a change of a
tracked column closes the open version and opens another, and untracked
changes or vanished keys leave history alone.  Closed versions never take
part in the join, so its size is bounded by the number of live keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import as_timestamp, flag_event, is_valid_timestamp, parse_time_text
from tidewatch.operators.cleanse import latest_per_key
from tidewatch.operators.staging import SECURITY_FLAGS, text_to_boolean

HISTORY_COLUMNS = ("event_id", "event_type", "user_email", "is_brute_force", "is_escalation",
                   "is_impossible_travel", "event_time")
TRACKED = ("is_brute_force", "is_escalation", "is_impossible_travel")
FLAGGED_COLUMNS = ("event_id", "event_type", "user_email", "source_ip", "region", "event_time",
                   "success") + tuple(n for n, _ in SECURITY_FLAGS)


def landed_snapshot(logs: DataFrame, cutoff: str) -> DataFrame:
    """The flagged security table as a run at ``cutoff`` saw it.

    Rows landed at or before the cutoff are staged and flagged with
    ``as_of = cutoff``; of those, the latest landed copy of each id is kept.
    """
    seen = logs.filter(F.col("landed_at") <= as_timestamp(cutoff)).filter(
        F.col("event_id").isNotNull())
    staged = seen.withColumns({"event_time": parse_time_text("event_time"),
                               "success": text_to_boolean("success")})
    flagged = staged.filter(is_valid_timestamp("event_time", cutoff)).withColumns(
        {name: flag_event("event_type", label) for name, label in SECURITY_FLAGS})
    return latest_per_key(flagged, "event_id").select(*FLAGGED_COLUMNS)


def _changed(cols: Iterable[str], left: str, right: str) -> Column:
    diff = F.lit(False)
    for c in cols:
        diff = diff | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return diff


def scd2_merge(history: DataFrame | None, source: DataFrame, valid_at: str, key: str = "event_id",
               columns: Sequence[str] = HISTORY_COLUMNS,
               tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Apply one run's ``source`` to ``history`` at time ``valid_at``."""
    at = as_timestamp(valid_at)
    src = source.select(*columns)
    if history is None:
        return src.withColumns({"valid_from": at, "valid_to": F.lit(None).cast("timestamp")})
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    j = open_.alias("h").join(src.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"),
                              "full_outer")
    has_h, has_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = has_h & has_s & _changed(tracked, "h", "s")
    old = F.struct(*[F.col(f"h.{c}").alias(c) for c in columns],
                   F.col("h.valid_from").alias("valid_from"),
                   F.when(changed, at).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"))
    new = F.struct(*[F.col(f"s.{c}").alias(c) for c in columns], at.alias("valid_from"),
                   F.lit(None).cast("timestamp").alias("valid_to"))
    emitted = j.select(F.inline(F.array_compact(F.array(
        F.when(has_h, old), F.when(has_s & (~has_h | changed), new)))))
    return closed.unionByName(emitted)


def history_as_of(history: DataFrame, ts: str) -> DataFrame:
    """The versions valid at ``ts``: at most one per key."""
    t = as_timestamp(ts)
    return history.filter((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "event_id",
                     columns: Sequence[str] = FLAGGED_COLUMNS) -> DataFrame:
    """Keys inserted, deleted or updated (any column differs, NULL equal to NULL)."""
    j = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"),
                            "full_outer")
    in_o, in_n = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    kind = (F.when(~in_o, "inserted").when(~in_n, "deleted")
            .when(_changed([c for c in columns if c != key], "o", "n"), "updated"))
    return j.select(F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
                    kind.alias("change_type")).filter(F.col("change_type").isNotNull())


def replay_daily_runs(logs: DataFrame, first_run: str, last_run: str,
                      columns: Sequence[str] = HISTORY_COLUMNS,
                      tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The history that merging one run per midnight from ``first_run`` to ``last_run`` gives.

    Equal to applying :func:`scd2_merge` with :func:`landed_snapshot` at each
    cutoff in turn, but computed in one pass: a landed copy becomes visible at
    the first cutoff not before its landing and event time and stays visible;
    each key's source row at a cutoff is its latest visible copy; a version
    opens where the tracked flags differ from the previous state.  All windows
    are per event id, so there is one shuffle and no hot key.
    """
    first, last = as_timestamp(first_run + " 00:00:00"), as_timestamp(last_run + " 00:00:00")
    staged = logs.filter(F.col("event_id").isNotNull()).withColumns({
        "event_time": parse_time_text("event_time"),
        "success": text_to_boolean("success")})
    seen = F.greatest(F.col("landed_at"), F.col("event_time"))
    day = F.date_trunc("day", seen)
    visible = F.greatest(first, F.when(day == seen, day).otherwise(day + F.expr("INTERVAL 1 DAY")))
    copies = (staged.filter(F.col("event_time") >= as_timestamp("2020-01-01 00:00:00"))
              .withColumn("_visible", visible).filter(F.col("_visible") <= last)
              .withColumns({name: flag_event("event_type", label)
                            for name, label in SECURITY_FLAGS}))
    # Rank every copy of an id in the order the per-run snapshot keeps them
    # (latest landing, then file, then the other columns), so ties resolve alike.
    ties = ["event_type", "user_email", "source_ip", "region", "event_time", "success",
            "risk_score", "device_type"]
    order = Window.partitionBy("event_id").orderBy(
        F.col("landed_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ties])
    copies = copies.withColumn("_rank", F.row_number().over(order))
    per_cutoff = copies.groupBy("event_id", "_visible").agg(
        F.min(F.struct("_rank", *columns)).alias("_best"))
    by_key = Window.partitionBy("event_id").orderBy("_visible")
    states = per_cutoff.withColumn(
        "_state", F.min("_best").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    flags = F.struct(*[F.col("_state")[c].alias(c) for c in tracked])
    states = states.withColumn("_flags", flags).withColumn(
        "_prev", F.lag("_flags").over(by_key))
    opened = states.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_flags")))
    return opened.select(
        *[F.col("_state")[c].alias(c) for c in columns],
        F.col("_visible").alias("valid_from"),
        F.lead("_visible").over(Window.partitionBy("event_id").orderBy("_visible"))
        .alias("valid_to"))
