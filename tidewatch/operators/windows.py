"""Exact per-key windows that stay parallel when one key is hot.

A window partitioned only by user or address puts all of a key's rows in one
task; with a service account holding a tenth of all events that task becomes
the job.  These helpers add a time (or position) bucket to the partition and
copy the few rows a frame can reach across a bucket edge into the next
bucket as context rows.  Frames computed there are exact for the bucket's
own rows; context rows are dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import epoch_seconds

OWN, BUCKET, SEC = "_own", "_bucket", "_sec"


def replicate_by_time(df: DataFrame, ts: str, back: int, ahead: int,
                      bucket_seconds: int) -> DataFrame:
    """Copy each row to every bucket whose own rows a frame of ``[-back, +ahead]`` s can reach.

    Adds ``_sec`` (epoch seconds), ``_bucket`` and ``_own`` (the row's home
    bucket).  A row at ``t`` is context for rows in ``[t - ahead, t + back]``.
    """
    if bucket_seconds < max(back, ahead, 1):
        raise ValueError("bucket must be at least as wide as the frame")
    sec = epoch_seconds(ts)
    out = df.withColumn(SEC, sec).filter(F.col(SEC).isNotNull())
    out = out.withColumn(BUCKET, F.explode(F.sequence(
        F.floor((F.col(SEC) - ahead) / bucket_seconds),
        F.floor((F.col(SEC) + back) / bucket_seconds))))
    return out.withColumn(OWN, F.col(BUCKET) == F.floor(F.col(SEC) / bucket_seconds))


def trailing_counts(anchors: DataFrame, anchor_key: str, anchor_ts: str,
                    events: dict[str, DataFrame], within: int,
                    bucket_seconds: int | None = None) -> DataFrame:
    """For each anchor row, count events of each kind with its key in ``[ts - within, ts]``.

    ``events`` maps an output column name to a DataFrame with columns ``key``
    and ``time``.  Events are first counted per key and second, which bounds the
    rows of a frame however busy a key is.  Anchors and counts are unioned and
    each count is the difference of two running totals, so no anchor-event pairs are
    materialised and the time grows with the rows, not with those of a frame.
    """
    bucket = bucket_seconds or max(4 * within, 3600)
    anchor_cols = anchors.columns
    a = anchors.select(F.col(anchor_key).alias("_key"), F.col(anchor_ts).alias("_time"),
                       F.lit(None).cast("string").alias("_kind"), F.lit(0).cast("bigint").alias("_n"),
                       F.struct(*anchor_cols).alias("_anchor"))
    parts = [a]
    for name, ev in events.items():
        # Events without a key match nothing; anchors without one keep zero counts.
        seconds = (ev.filter(F.col("key").isNotNull())
                   .groupBy(F.col("key").alias("_key"), F.date_trunc("second", "time").alias("_time"))
                   .agg(F.count(F.lit(1)).alias("_n")))
        parts.append(seconds.select("_key", "_time", F.lit(name).alias("_kind"), "_n",
                               F.lit(None).cast(a.schema["_anchor"].dataType).alias("_anchor")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Anchors only need their home bucket; events reach forward by ``within``.
    rows = replicate_by_time(rows, "_time", back=within, ahead=0, bucket_seconds=bucket)
    rows = rows.filter(F.col("_anchor").isNull() | F.col(OWN))
    # A sliding frame is summed anew for each row; running totals take each row once.
    in_order = Window.partitionBy("_key", BUCKET).orderBy(SEC)
    until, before = (in_order.rangeBetween(Window.unboundedPreceding, end) for end in (0, -within - 1))
    counts = {}
    for name in events:
        own = F.sum(F.when(F.col("_kind") == name, F.col("_n")).otherwise(0))
        counts[name] = own.over(until) - F.coalesce(own.over(before), F.lit(0))
    out = rows.withColumns(counts).filter(F.col("_anchor").isNotNull())
    return out.select("_anchor.*", *[F.col(n).cast("bigint").alias(n) for n in events])


def counts_until(points: DataFrame, ts: str, times: DataFrame, name: str,
                 bucket_seconds: int = 3600) -> DataFrame:
    """``points`` with the number of ``times`` (one column ``time``) at or before each one's ``ts``.

    Counts run within each bucket of time; the totals of the buckets before, one row
    for each, are then added.  No pairs of points and times are made.
    """
    at = points.select(F.unix_micros(ts).alias("_at"), F.lit(0).cast("bigint").alias("_n"),
                       F.struct(*points.columns).alias("_point"))
    counted = times.filter("time is not null").groupBy(F.unix_micros("time").alias("_at")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_point", F.lit(None).cast(at.schema["_point"].dataType))
    rows = at.unionByName(counted).withColumn(BUCKET, F.floor(F.col("_at") / (bucket_seconds * 1_000_000)))
    totals = rows.groupBy(BUCKET).agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    running = F.sum("_n").over(Window.partitionBy(BUCKET).orderBy("_at"))
    return (rows.withColumn("_n", running).filter("_point is not null").join(offsets, BUCKET)
            .select("_point.*", (F.col("_n") + F.col("_before")).alias(name)))


def dense_positions(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                    bucket_seconds: int = 86400) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in its key's (ts, tiebreak) order.

    Rows are numbered inside (key, day) buckets in parallel; the bucket
    offsets come from a running sum over the small (key, day) count table.
    """
    day = F.floor(epoch_seconds(ts) / bucket_seconds)
    local_w = Window.partitionBy(*keys, "_day").orderBy(F.col(ts), F.col(tiebreak))
    local = df.withColumn("_day", day).withColumn("_i", F.row_number().over(local_w))
    counts = local.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    return (local.join(offsets.drop("_c"), [*keys, "_day"])
            .withColumn("_pos", F.col("_off") + F.col("_i")).drop("_day", "_i", "_off"))


def replicate_by_position(df: DataFrame, lookback: int, block_rows: int = 100000) -> DataFrame:
    """Copy rows so a frame of the ``lookback`` previous positions is complete in each block."""
    if block_rows <= lookback:
        raise ValueError("block must hold more rows than the lookback")
    out = df.withColumn(BUCKET, F.explode(F.sequence(
        F.floor(F.col("_pos") / block_rows), F.floor((F.col("_pos") + lookback) / block_rows))))
    return out.withColumn(OWN, F.col(BUCKET) == F.floor(F.col("_pos") / block_rows))


def trailing_baseline(df: DataFrame, keys: list[str], ts: str, tiebreak: str, lookback: int,
                      min_history: int, block_rows: int = 100000) -> DataFrame:
    """Rows with the mean and deviation of ``value`` over the key's previous ``lookback`` rows.

    Frames run per (key, block of positions) with the preceding rows copied in, so a
    key with most of the rows still spreads over many tasks.  Rows without a value,
    with under ``min_history`` earlier ones or with a constant baseline are left out.
    """
    rows = replicate_by_position(dense_positions(df, keys, ts, tiebreak), lookback, block_rows)
    frame = Window.partitionBy(*keys, BUCKET).orderBy("_pos").rowsBetween(-lookback, -1)
    out = rows.withColumns({"baseline_mean": F.avg("value").over(frame),
                            "baseline_stddev": F.stddev_samp("value").over(frame),
                            "_n": F.count("value").over(frame)})
    out = out.filter(F.col(OWN) & F.col("value").isNotNull() & (F.col("_n") >= min_history)
                     & (F.col("baseline_stddev") > 0))
    return out.withColumn("z_score", (F.col("value") - F.col("baseline_mean"))
                          / F.col("baseline_stddev"))


def series_by_gap(df: DataFrame, key: str, ts: str, within: int,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Add ``_series``: a number shared by a key's rows that follow each other closely.

    In time order a row belongs to the series of the row before it if at most
    ``within`` seconds lie between them.  Each bucket of time finds the starts among its
    own rows, given the rows just before it; the starts in all buckets before are then
    added, of which there is one count for each bucket.  Rows without a time are left out.
    """
    rows = replicate_by_time(df, ts, back=within, ahead=0, bucket_seconds=max(bucket_seconds, within))
    in_order = Window.partitionBy(key, BUCKET).orderBy(SEC)
    before = F.lag(SEC).over(in_order)
    starts = F.when(before.isNull() | (F.col(SEC) - before > within), 1).otherwise(0)
    # Rows of the same second share one count, whichever of them is the start.
    rows = rows.withColumn("_start", starts).filter(OWN).withColumn("_local", F.sum("_start").over(in_order))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, BUCKET).agg(F.sum("_start").alias("_n")).select(
        F.col(key).alias("_of"), F.col(BUCKET).alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (rows.join(offsets, F.col(key).eqNullSafe(F.col("_of")) & (F.col(BUCKET) == F.col("_at")))
            .withColumn("_series", F.col("_off") + F.col("_local"))
            .drop(SEC, BUCKET, OWN, "_start", "_local", "_of", "_at", "_off"))
