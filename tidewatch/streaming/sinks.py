"""Micro-batch sinks that never delete, and the reads that resolve them.

Append-only streams use Spark's file sink, whose commit log makes each batch
visible exactly once.  Streams that work on whole batches use :func:`upsert_sink`: every
attempt of batch ``N`` writes ``_batch=N/attempt=<id>``; a re-run batch adds
an attempt instead of replacing one.  :func:`read_batches` keeps one attempt per
batch, and :func:`read_upserted` of those the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.sources.tables import new_version_id, read_if_present, write_new

BATCH = "_batch"


def upsert_sink(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of each batch's new or changed rows."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_new(df, f"{table.rstrip('/')}/{BATCH}={batch_id:012d}/attempt={new_version_id()}")
    return write


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of all batches with their ``_batch``.

    One attempt is kept per batch: the newest committed one, as attempts of a batch
    hold the same rows.
    """
    rows = read_if_present(spark, table)
    if rows is None:
        return None
    chosen = rows.select(BATCH, "attempt").distinct().groupBy(BATCH).agg(
        F.max("attempt").alias("attempt"))
    return rows.join(chosen, [BATCH, "attempt"], "left_semi").drop("attempt")


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row per key of an upsert sink: later batches win."""
    rows = read_batches(spark, table)
    if rows is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", BATCH)


def file_sink(df: DataFrame, path: str, checkpoint: str):
    """Start an append-mode stream into a Parquet folder (exactly once via its commit log)."""
    return (df.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
