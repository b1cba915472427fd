"""Time-band joins planned as hash or sort-merge equi-joins.

A condition such as ``0 <= run.start - change.time <= 1800`` has no equality
key, so Spark would plan it as a broadcast nested loop (or a Cartesian
product) whose cost grows with the product of both sides.  The band join
turns it into an equi-join on a time bucket:

* each left row gets one bucket ``floor(L / w)``;
* each right row is copied to every bucket that ``R + lo .. R + hi`` touches
  (at most ``ceil((hi - lo) / w) + 1``, two with the default width);
* the join is on the bucket (and any equality keys) and the exact band is
  applied as a residual filter.

A left row has exactly one bucket, so no pair is produced twice and no
de-duplication is needed.  Buckets spread a hot equality key (a service
account, a busy job) over time.  A bucket in which both sides are dense makes many
pairs from few bytes, so it is split by its count of pairs (:func:`split_dense`).
A NULL time or key never matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import epoch_seconds
from tidewatch.session import materialize

_LS, _RS, _LB, _RB = "_band_lsec", "_band_rsec", "_band_lbucket", "_band_rbucket"
# The part numbers that split_dense adds.
LEFT_PART, RIGHT_PART = _LP, _RP = "_band_lpart", "_band_rpart"
_LN, _RN = "_band_lrows", "_band_rrows"
# Pairs of one bucket that a single task compares.
PAIRS_PER_TASK = 100_000_000
# Pairs of several buckets that a task compares, and the most tasks for which buckets are dealt out.
PAIRS_TOGETHER, MOST_TASKS = 1_000_000, 10_000


def split_dense(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                pairs_per_task: int = PAIRS_PER_TASK, deal: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both sides of an equi-join with a part number, ``_band_lpart`` and ``_band_rpart``.

    Joining on the part as well gives the same pairs.  A key whose rows make more than
    ``pairs_per_task`` pairs becomes a grid: each left row has one line of it and each
    right row one column, so every pair meets in exactly one cell, and a cell holds
    about ``pairs_per_task`` pairs.  All other keys have one part and are not copied.
    Lines and columns follow a hash of the whole row, so a task that runs again deals
    them alike; rows equal in every column stay together.

    With ``deal`` both sides are also dealt to as many tasks as their pairs need.  Spark would
    choose the tasks by the bytes of the two sides, which may be few where pairs are very many.

    Counting needs both sides before the join, so they are checkpointed first where the
    session has a folder for it; their sources are then read once.
    """
    left, right = materialize(left), materialize(right)
    side = max(math.isqrt(pairs_per_task), 1)
    lines = left.groupBy(*[F.col(c).alias(f"_on{i}") for i, c in enumerate(left_on)]).agg(
        F.count(F.lit(1)).alias(_LN))
    columns = right.groupBy(*[F.col(c).alias(f"_on{i}") for i, c in enumerate(right_on)]).agg(
        F.count(F.lit(1)).alias(_RN))
    pairs = F.col(_LN).cast("double") * F.col(_RN)
    met = lines.join(columns, [f"_on{i}" for i in range(len(left_on))])
    every, most = met.agg(F.coalesce(F.sum(pairs), F.lit(0.0)), F.coalesce(F.max(pairs), F.lit(0.0))).first()
    tasks = min(math.ceil(every / PAIRS_TOGETHER), MOST_TASKS) if deal else 1

    def to_tasks(df: DataFrame, *on: str) -> DataFrame:
        return df.repartition(tasks, *on) if tasks > 1 else df

    if most <= pairs_per_task:
        whole = F.struct(F.lit(0).cast("bigint").alias("l"), F.lit(0).cast("bigint").alias("r"))
        return to_tasks(left, *left_on).withColumn(_LP, whole), to_tasks(right, *right_on).withColumn(_RP, whole)
    dense = met.filter(pairs > pairs_per_task).withColumns(
        {_LN: F.ceil(F.col(_LN) / side), _RN: F.ceil(F.col(_RN) / side)})

    def dealt(df: DataFrame, on: Sequence[str], own: str, other: str, part: str, cell) -> DataFrame:
        place = F.pmod(F.xxhash64(*df.columns), F.coalesce(own, F.lit(1)))
        copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
        match = [F.col(c) == F.col(f"_on{i}") for i, c in enumerate(on)]
        parts = (df.join(dense, match, "left")
                 .select(*df.columns, place.alias("_place"), F.explode(copies).alias("_copy"))
                 .withColumn(part, cell(F.col("_place"), F.col("_copy"))).drop("_place", "_copy"))
        return to_tasks(parts, *on, part)

    return (dealt(left, left_on, _LN, _RN, _LP, lambda place, copy: F.struct(place.alias("l"), copy.alias("r"))),
            dealt(right, right_on, _RN, _LN, _RP, lambda place, copy: F.struct(copy.alias("l"), place.alias("r"))))


def band_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
              lo: int, hi: int, keys: Sequence[tuple[str, str]] = (),
              residual: Column | None = None, bucket_seconds: int | None = None,
              pairs_per_task: int | None = None) -> DataFrame:
    """All pairs with ``lo <= left_ts - right_ts <= hi`` in whole epoch seconds.

    ``left`` and ``right`` must not share column names (prefix them first).
    ``keys`` lists (left column, right column) pairs that must be equal.
    ``residual`` is any further predicate over the joined columns.  The output
    has every column of both sides.  ``pairs_per_task`` bounds the pairs of one
    bucket that a single task compares; by default only joins on time alone count
    their pairs, as keys already spread a bucket.
    """
    if hi < lo:
        raise ValueError("band upper bound below lower bound")
    width = bucket_seconds or max(hi - lo, 1)
    lft = left.withColumn(_LS, epoch_seconds(left_ts)).withColumn(
        _LB, F.floor(F.col(_LS) / width))
    rgt = right.withColumn(_RS, epoch_seconds(right_ts)).withColumn(
        _RB, F.explode(F.sequence(F.floor((F.col(_RS) + lo) / width),
                                  F.floor((F.col(_RS) + hi) / width))))
    cond = F.col(_LB) == F.col(_RB)
    if pairs_per_task or not keys:
        lft, rgt = split_dense(lft, rgt, [_LB, *[k for k, _ in keys]], [_RB, *[k for _, k in keys]],
                               pairs_per_task or PAIRS_PER_TASK, deal=True)
        cond = cond & (F.col(_LP) == F.col(_RP))
    for lk, rk in keys:
        cond = cond & (F.col(lk) == F.col(rk))
    gap = F.col(_LS) - F.col(_RS)
    cond = cond & gap.between(lo, hi)
    if residual is not None:
        cond = cond & residual
    return lft.join(rgt, cond, "inner").drop(_LS, _RS, _LB, _RB, _LP, _RP)


def band_gap_seconds(left_ts: str, right_ts: str) -> Column:
    """``left_ts - right_ts`` in whole seconds, as used by :func:`band_join`."""
    return epoch_seconds(left_ts) - epoch_seconds(right_ts)


def interval_join(intervals: DataFrame, events: DataFrame, start: str, end: str, ts: str,
                  keys: Sequence[tuple[str, str]] = (), bucket_seconds: int = 3600) -> DataFrame:
    """All pairs of an interval and an event with ``start <= ts <= end``, both ends included.

    Intervals differ in length, so each is copied to every bucket of time that it
    touches, while an event has one: no pair comes twice, and a long interval meets
    its events in many tasks.  Names and ``keys`` are as for :func:`band_join`.
    """
    bucket = lambda c: F.floor(epoch_seconds(c) / bucket_seconds)
    spread = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        _LB, F.explode(F.sequence(bucket(start), bucket(end))))
    cond = (F.col(_LB) == F.col(_RB)) & F.col(ts).between(F.col(start), F.col(end))
    for left_key, right_key in keys:
        cond = cond & (F.col(left_key) == F.col(right_key))
    return spread.join(events.withColumn(_RB, bucket(ts)), cond).drop(_LB, _RB)
