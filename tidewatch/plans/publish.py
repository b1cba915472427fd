"""Jobs that publish their result as a table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import work_dir
from tidewatch.sources.tables import republished


def source_id(root: str) -> str:
    """A short name for an input folder, so that outputs of different inputs stay apart."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name`` made from the input folder ``root`` is published."""
    return f"{work_dir(spark)}/tidewatch/tables/{source_id(root)}/{name}"


def published(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job``, whose result replaces the table of its name and is read back from there."""
    @wraps(job)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        return republished(job(spark, root, *args, **kwargs), table_path(spark, root, job.__name__))

    return run
