"""Question history of the investigation assistant: batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp

HISTORY_COLUMNS = ("history_id", "question", "answer", "sources_used", "asked_at",
                   "response_time_ms")


def question_records(batch: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """History rows for a batch of answered questions.

    ``batch`` has ``batch_row`` (a unique id of the row within the batch),
    ``question``, ``answer``, ``sources`` (array of evidence paths) and
    ``response_time_ms``.  ``history_id`` is a 63-bit hash of the batch row
    and ``as_of``: identical on re-runs, new for a new batch time.
    """
    sources = F.when(F.size("sources") > 0, F.array_join("sources", ", "))
    history_id = F.xxhash64(F.col("batch_row"), F.lit(as_of)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return batch.select(history_id.alias("history_id"), "question", "answer",
                        sources.alias("sources_used"), as_timestamp(as_of).alias("asked_at"),
                        F.col("response_time_ms").cast("int").alias("response_time_ms"))


def append_questions(records: DataFrame, table_path: str) -> None:
    """Append history rows to the question history table."""
    records.select(*HISTORY_COLUMNS).write.mode("append").parquet(table_path)
