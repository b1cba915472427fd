"""Helpers that combine DataFrames without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side.

    The frames have distinct column names; they are unioned with the missing
    columns NULL and folded with ``first(ignorenulls)``, so no join (and no
    Cartesian product) is planned.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])
