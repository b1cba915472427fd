"""Shared storage and column helpers of the corpus operators."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's tables, in the folder that
    ``spark.checkpoint.dir`` names, which all executors share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Cuts the lineage: a lost executor costs at most the tasks it was running,
    and the optimizer sees the table's true size when it picks joins.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on sends Python at most about 4 MB of rows at once.

    Whole texts are large rows: at Spark's 64 MB, a batch and its copies in the
    executor and in each Python worker take more memory than all else.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs


def mounted(path: str) -> str:
    """``path`` as the file path under which every machine mounts it.

    Memory-mapped files need a file system (local, NFS or a FUSE mount), so a
    path in an object store raises.
    """
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted folder, not {path!r}")
    return unquote(parts.path)


def utf8(column: str = "text") -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary"))


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
