"""Evidence document files: export per source, and reading user document folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.combine import union_all
from tidewatch.sources.tables import new_version_id, write_new

# Document kinds, each written to its own folder.
DOCUMENT_SOURCES = ("correlations", "alerts", "incidents", "runbooks")


def document_export(docs: DataFrame, summary: DataFrame, out_root: str, as_of_day: str,
                    version: str | None = None) -> DataFrame:
    """Write one folder per document source and the dated JSON summary, as a new version.

    Documents are JSON lines (``doc_id``, ``text``) under
    ``<out>/documents/version=<v>/source=<source>/``, so multi-line texts read
    back unchanged; the summary is ``<out>/quality_summary/<day>/version=<v>/``.
    A newer version supersedes earlier output, which is left in place.
    Returns (source, doc_count) read back from the files.
    """
    spark = docs.sparkSession
    version = version or new_version_id()
    doc_path = documents_path(out_root, version)
    write_new(docs.select("doc_id", "source", "text"), doc_path, "json", ("source",))
    sum_path = f"{out_root.rstrip('/')}/quality_summary/{as_of_day}/version={version}"
    write_new(summary.select(F.col("summary_json").alias("value")).coalesce(1), sum_path, "text")
    counts = read_documents(spark, doc_path).groupBy("source").agg(
        F.count(F.lit(1)).alias("doc_count"))
    sources = spark.createDataFrame([(s,) for s in DOCUMENT_SOURCES], "source string")
    back = sources.join(counts, "source", "left").fillna(0, ["doc_count"])
    summary_back = spark.read.text(sum_path).agg(F.count(F.lit(1)).alias("doc_count")).select(
        F.lit("quality_summary").alias("source"), "doc_count")
    return union_all([back, summary_back])


def documents_path(out_root: str, version: str) -> str:
    """Folder of one export version's documents."""
    return f"{out_root.rstrip('/')}/documents/version={version}"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of one export version written by :func:`document_export`."""
    return spark.read.schema("doc_id string, text string, source string").json(path)


def document_scan(spark: SparkSession, path: str, source: str = "runbooks") -> DataFrame:
    """Read a folder of text files as whole documents (doc_id is the file name)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("doc_id"), F.lit(source).alias("source"),
        F.col("value").alias("text"))
