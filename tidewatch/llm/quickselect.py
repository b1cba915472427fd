"""The k-th smallest key of a large table, and numbering sorted rows, without one sorted task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.shared import saved, unused


def _literal(key, kind: StructType) -> Column:
    return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in kind])


def kth_key(rows: DataFrame, k: int, pivots: int = 16) -> Column | None:
    """The ``k``-th smallest value (from 1) of the struct column ``key``, as a literal.

    Each round picks random keys of those still in question as pivots and counts
    the rows equal to each pivot and between two of them.  The counts tell which
    part holds the k-th row, and only that part stays in question; when it is a
    pivot itself, the search is over.  Only pivots and counts reach the driver.
    Returns None if there are fewer than ``k`` rows or ``k`` is 0.
    """
    kind, left, turn = rows.schema["key"].dataType, rows, 0
    while k > 0:
        turn += 1
        picked = left.select("key").distinct().orderBy(F.xxhash64(F.lit(turn), "key"), "key").limit(pivots)
        keys = [_literal(row.key, kind) for row in picked.orderBy("key").collect()]
        if not keys:
            return None
        # Twice the pivots below a key, and one more if it equals a pivot.
        pivot = F.array(*keys)
        part = F.size(F.filter(pivot, lambda p: p < F.col("key"))) + F.size(F.filter(pivot, lambda p: p <= F.col("key")))
        counts = dict(left.groupBy(part.alias("part")).count().collect())
        for part in range(2 * len(keys) + 1):
            if k <= counts.get(part, 0):
                break
            k -= counts.get(part, 0)
        else:
            return None
        above, equal = divmod(part, 2)
        if equal:
            return keys[above]
        if above:
            left = left.where(F.col("key") > keys[above - 1])
        if above < len(keys):
            left = left.where(F.col("key") < keys[above])
    return None


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, in the new column ``name``.

    Ranges of rows are sorted side by side.  A row's place is its place in its
    range plus the rows of all ranges before, of which only the sizes are summed.
    """
    at, part, base = (unused(rows, column) for column in ("at", "part", "base"))
    # The upper bits of these ids are the range, the lower 33 the row's place in it.
    ranges = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(at, F.monotonically_increasing_id()), "sorted").withColumn(part, F.shiftright(at, 33))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base))
    place = F.col(at).bitwiseAND(F.lit((1 << 33) - 1)) + F.col(base) + 1
    return ranges.join(bases, part).withColumn(name, place).drop(at, part, base)
