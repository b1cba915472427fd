"""Connected components of a large graph, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.shared import saved


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` reaches.

    ``edges`` has the long columns ``a`` and ``b``.  Alternates large-star and
    small-star steps, which link every neighbour to the smallest one until only
    stars are left.  Minima are taken before each shuffle and every step is
    written to shared storage, so neither a hub nor a lost executor hurts.
    """
    pairs = saved(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                  .where("node != low").distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (pairs.select(F.col("low").alias("node"), F.col("node").alias("other"))
                 .join(least, "node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("low"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low != least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .unionByName(least.withColumnRenamed("least", "low")).distinct())
        pairs = saved(small, "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    stars = pairs.select("node", F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
