"""Values far from what came before: exports of a user, and landed rows of a feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import parse_time_text
from tidewatch.operators.windows import trailing_baseline


def export_user_baseline(exports: DataFrame, lookback: int = 20, z: float = 3.0,
                         min_history: int = 5) -> DataFrame:
    """Exports whose rows or file size lie over ``z`` deviations above the same user's
    previous ``lookback`` exports."""
    measures = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value"))
        for name, column in (("rows", "rows_exported"), ("size", "file_size_mb"))]))
    rows = (exports.withColumn("export_time", parse_time_text("export_time"))
            .filter(F.col("export_time").isNotNull() & F.col("user_email").isNotNull())
            .select("export_id", "user_email", "export_time", measures.alias("_m"))
            .select("export_id", "_m.measure", "user_email", "export_time", "_m.value"))
    out = trailing_baseline(rows, ["user_email", "measure"], "export_time", "export_id",
                            lookback, min_history)
    high = F.col("value") > F.col("baseline_mean") + z * F.col("baseline_stddev")
    return out.filter(high).select(
        "export_id", "measure", "user_email", "export_time", "value", "baseline_mean",
        "baseline_stddev", "z_score")


def landing_volume_anomalies(feeds: dict[str, DataFrame], lookback: int = 24,
                             z: float = 3.0) -> DataFrame:
    """Hours in which a feed landed far fewer or more rows than in the ``lookback`` before.

    Hours without rows count 0, from a feed's first landing to the last of any feed.
    Rows are counted per hour first, so the windows see one row per feed and hour.
    """
    counts = reduce(DataFrame.unionByName, [
        df.filter(F.col("landed_at").isNotNull())
        .groupBy(F.date_trunc("hour", "landed_at").alias("landing_hour"))
        .agg(F.count(F.lit(1)).alias("records")).withColumn("dataset_name", F.lit(name))
        for name, df in feeds.items()])
    spans = (counts.groupBy("dataset_name")
             .agg(F.min("landing_hour").alias("_from"), F.max("landing_hour").alias("_to"))
             .withColumn("_to", F.max("_to").over(Window.partitionBy())))
    hours = spans.select("dataset_name", F.explode(F.sequence(
        "_from", "_to", F.expr("interval 1 hour"))).alias("landing_hour"))
    by_feed = Window.partitionBy("dataset_name").orderBy("landing_hour")
    before = by_feed.rowsBetween(-lookback, -1)
    off = F.col("records") - F.col("baseline_mean")
    return (hours.join(counts, ["dataset_name", "landing_hour"], "left").fillna(0, ["records"])
            .withColumns({"baseline_mean": F.avg("records").over(before),
                          "baseline_stddev": F.stddev_samp("records").over(before),
                          "_n": F.count("records").over(before)})
            .filter((F.col("_n") == lookback) & (F.abs(off) > z * F.col("baseline_stddev")))
            .select("dataset_name", "landing_hour", "records", "baseline_mean", "baseline_stddev",
                    F.when(off < 0, "drop").otherwise("surge").alias("change")))
