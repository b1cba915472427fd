"""Evidence documents for retrieval, rendered and chunked on the executors.

Documents are built with column expressions (``concat_ws``, ``date_format``,
``format_number``), never by collecting rows to the driver.  Every document is
``(doc_id, source, text)``; chunking splits the text into overlapping word
windows with ``posexplode(sequence(...))`` and ``slice``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp
from tidewatch.operators.combine import merge_single_rows, union_all
from tidewatch.operators.quality import CHECK_ORDER

DOCUMENT_COLUMNS = ("doc_id", "source", "text")

# Text standing for a missing value in rendered documents.
NONE_TEXT = "None"


def _show(c: Column) -> Column:
    """A value as document text, NULL shown as None."""
    return F.coalesce(c.cast("string"), F.lit(NONE_TEXT))


def _show_time(c: str) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(NONE_TEXT))


def _lines(*pairs: tuple[str, Column]) -> Column:
    return F.concat_ws("\n", *[F.concat(F.lit(f"{label}: "), value) for label, value in pairs])


def correlation_documents(records: DataFrame, min_confidence: float = 0.8,
                          limit: int | None = 200) -> DataFrame:
    """One document per high-confidence correlation: the best ``limit``, or all if it is None."""
    kept = records.filter(F.col("confidence_score") >= min_confidence)
    if limit is not None:
        kept = kept.orderBy(F.col("confidence_score").desc(), "correlation_id").limit(limit)
    minutes = F.format_number(F.col("time_diff_minutes"), 1)
    text = _lines(("Correlation ID", _show(F.col("correlation_id"))),
                  ("Type", _show(F.col("correlation_type"))),
                  ("Pipeline run ID", _show(F.col("pipeline_run_id"))),
                  ("Pipeline name", _show(F.col("pipeline_name"))),
                  ("Failed at", _show_time("pipeline_failed_at")),
                  ("Error message", _show(F.col("error_message"))),
                  ("Security event ID", _show(F.col("security_event_id"))),
                  ("Security event type", _show(F.col("security_event_type"))),
                  ("Involved user", _show(F.col("involved_user"))),
                  ("Time difference (minutes)", F.coalesce(minutes, F.lit(NONE_TEXT))),
                  ("Confidence", _show(F.col("confidence_score"))))
    return kept.select(F.col("correlation_id").alias("doc_id"),
                       F.lit("correlations").alias("source"), text.alias("text"))


ALERT_FLAG_NAMES = (("is_brute_force", "brute_force"), ("is_escalation", "escalation"),
                    ("is_impossible_travel", "impossible_travel"),
                    ("is_large_export", "large_export"), ("is_token_rotation", "token_rotation"))


def alert_documents(alert_events: DataFrame) -> DataFrame:
    """One document per served alert event, listing its true flags."""
    flags = F.coalesce(F.nullif(F.concat_ws(", ", *[F.when(F.col(c), F.lit(n))
                                                    for c, n in ALERT_FLAG_NAMES]), F.lit("")),
                       F.lit("none"))
    text = _lines(("Event ID", _show(F.col("event_id"))),
                  ("Event type", _show(F.col("event_type"))),
                  ("User", _show(F.col("user_email"))), ("Region", _show(F.col("region"))),
                  ("Event time", _show_time("event_time")), ("Flags", F.col("flags")))
    return (alert_events.withColumn("flags", flags)
            .select(F.col("event_id").alias("doc_id"), F.lit("alerts").alias("source"),
                    text.alias("text"), "flags"))


def incident_documents(busiest: DataFrame) -> DataFrame:
    """One document per busy hour-and-region summary."""
    doc_id = F.concat(F.date_format("incident_hour", "yyyy-MM-dd HH:mm:ss"), F.lit("_"),
                      _show(F.col("region")))
    text = _lines(("Hour", _show_time("incident_hour")), ("Region", _show(F.col("region"))),
                  ("Total events", _show(F.col("total_events"))),
                  ("Brute force events", _show(F.col("brute_force_count"))),
                  ("Privilege escalations", _show(F.col("escalation_count"))),
                  ("Impossible travel events", _show(F.col("impossible_travel_count"))),
                  ("Large exports", _show(F.col("large_export_count"))))
    return busiest.select(doc_id.alias("doc_id"), F.lit("incidents").alias("source"),
                          text.alias("text"))


def runbook_corpus(playbooks: DataFrame) -> DataFrame:
    """Runbook library rows as documents with their file name and title."""
    return playbooks.select(F.col("path").alias("doc_id"), F.lit("runbooks").alias("source"),
                            F.substring_index("path", "/", -1).alias("file_name"), "title",
                            F.col("body").alias("text"))


QUALITY_ADVICE = ("Investigate failed checks first, then warnings; rerun the affected jobs "
                  "after fixing their inputs and confirm the incident count goes down.")


def quality_summary_document(results: DataFrame, failure_rates: DataFrame,
                             incidents: DataFrame, runs: DataFrame,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The one-record reliability summary with its JSON rendering.

    Each input is reduced to one row by its own aggregate and the rows are
    merged column-wise (:func:`merge_single_rows`); nothing is collected.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check_name"))
    issue = F.when(F.col("status").isin("fail", "warn"),
                   F.struct(order.alias("pos"), F.col("check_name").alias("name")))
    checks = results.agg(
        F.array_sort(F.collect_set("dataset_name")).alias("datasets"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.transform(F.array_sort(F.collect_list(issue)), lambda s: s["name"]).alias("issues"))
    rates = failure_rates.agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("pipeline_name", "failure_rate")))).alias("failure_rates"))
    count = incidents.agg(F.count(F.lit(1)).alias("incident_count"))
    span = runs.agg(F.min("start_time").alias("data_from"), F.max("start_time").alias("data_to"))
    row = merge_single_rows(checks, rates, count, span)
    fields = ["generated_at", "data_from", "data_to", "datasets", "total_checks", "passed",
              "warned", "failed", "issues", "failure_rates", "incident_count", "advice"]
    row = row.withColumns({"generated_at": as_timestamp(as_of), "advice": F.lit(QUALITY_ADVICE),
                           "incident_count": F.coalesce("incident_count", F.lit(0))})
    return row.select(*fields, F.to_json(F.struct(*fields)).alias("summary_json"))


# Words of a text: maximal runs of characters that are not Unicode white space.
WORD_PATTERN = r"(?U)\S+"


def chunk_documents(docs: DataFrame, size: int = 200, overlap: int = 40) -> DataFrame:
    """Overlapping word chunks of every document, with their source.

    Chunks start at 0, step, 2 step, ... (step = size - overlap) while the
    start is 0 or ``start + overlap`` is below the word count.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below size")
    step = size - overlap
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), 0)
    with_words = docs.select("doc_id", "source", words.alias("_words")).withColumn(
        "_n", F.size("_words"))
    last = F.greatest(F.lit(0), F.ceil((F.col("_n") - overlap) / F.lit(step)) - 1)
    starts = with_words.filter(F.col("_n") > 0).select(
        "doc_id", "source", "_words", F.posexplode(F.sequence(F.lit(0), last)))
    chunk = F.slice("_words", F.col("col") * step + 1, size)
    return starts.select("doc_id", "source", F.col("pos").cast("int").alias("chunk_index"),
                         F.array_join(chunk, " ").alias("chunk_text"),
                         F.size(chunk).cast("int").alias("n_words"))


def evidence_documents(correlations: DataFrame, alerts: DataFrame, incidents: DataFrame,
                       runbooks: DataFrame) -> DataFrame:
    """All evidence document kinds as one (doc_id, source, text) table."""
    return union_all([d.select(*DOCUMENT_COLUMNS)
                      for d in (correlations, alerts, incidents, runbooks)])
