"""Streaming jobs over landed security, admin and run files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp, parse_time_text
from tidewatch.operators import correlate, detect, staging
from tidewatch.operators.cleanse import RULES
from tidewatch.operators.detect import ALERT_COLUMNS
from tidewatch.operators.summary import summary_aggregates
from tidewatch.sources.feeds import SCHEMAS
from tidewatch.streaming.sinks import BATCH, file_sink, read_batches, read_upserted, upsert_sink

# Lateness accepted behind the newest valid event time seen.
LATENESS = "10 days"


def landed_stream(spark: SparkSession, landing: str, table: str,
                  files_per_trigger: int = 50) -> DataFrame:
    """Landed Parquet files of one feed as a stream, with the feed's declared schema."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, so it may outgrow the executors' heap."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ingest_security_logs(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                         as_of: str = DEFAULT_AS_OF, files_per_trigger: int = 50,
                         lateness: str | None = None) -> None:
    """Append newly landed security events to bronze, dropping re-delivered ids.

    Streaming state holds the event ids seen, and only those.  Each batch asks it which
    of its ids are new and appends the first arrival of each (least ``landed_at``, then
    least ``source_file``); later copies are dropped.  With ``lateness`` (for example
    ``"10 days"``) an id is forgotten once the landing-time watermark has passed it by
    that much; without it ids are kept for good, which is exact for re-sends at any
    distance.  Rows without an id are kept.  Progress and state are checkpointed and one
    attempt of each batch is read (:func:`read_bronze_security_logs`), so a restart
    neither loses nor repeats rows.
    """
    cols = SCHEMAS["security_logs"].fieldNames()
    order = ["landed_at", "source_file"] + [c for c in cols
                                            if c not in ("event_id", "landed_at", "source_file")]
    logs = landed_stream(spark, landing, "security_logs", files_per_trigger)
    ids = logs.filter(F.col("event_id").isNotNull()).select("event_id", "landed_at")
    if lateness is not None:
        ids = ids.withWatermark("landed_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    else:
        ids = ids.dropDuplicates(["event_id"])
    # Both sides of the union read the same files in a batch.
    news = ids.select("event_id", *[F.lit(None).cast(logs.schema[c].dataType).alias(c) for c in cols if c != "event_id"],
                      F.lit(True).alias("_new"))
    append = upsert_sink(bronze)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The mark of a new id comes first, then its copies in order of arrival.
        spread = F.when(F.col("event_id").isNull(), F.xxhash64(*cols))
        arrival = Window.partitionBy("event_id", spread).orderBy(
            F.col("_new").desc(), *[F.col(c).asc_nulls_last() for c in order])
        first = F.coalesce(F.lag("_new").over(arrival), F.lit(False)) | F.col("event_id").isNull()
        kept = batch.withColumn("_first", first).filter(F.col("_first") & ~F.col("_new"))
        append(kept.select(*cols, as_timestamp(as_of).alias("ingestion_timestamp")), batch_id)

    rows = logs.select(*cols, F.lit(False).alias("_new")).unionByName(news)
    with _state_on_disk(spark):
        query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        _run(query)


def read_bronze_security_logs(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze security table written by :func:`ingest_security_logs`."""
    return read_batches(spark, bronze).drop(BATCH)


def _flagged_stream(spark: SparkSession, landing: str, as_of: str, files: int,
                    label: str | None = None) -> DataFrame:
    """Flagged security events, or only those of one ``label``.

    Labels are compared as landed, so times are parsed for the events asked for alone.
    """
    logs = landed_stream(spark, landing, "security_logs", files)
    if label is not None:
        logs = logs.filter(F.col("event_type") == label)
    return staging.flag_security_logs(staging.stage_security_logs(logs), as_of)


def hourly_summary(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   as_of: str = DEFAULT_AS_OF, files_per_trigger: int = 50) -> None:
    """Keep per-hour, per-region event counts of the security stream up to date.

    An event-time watermark (``LATENESS`` behind the newest event) bounds the
    window state; each micro-batch upserts the windows it changed.
    """
    flagged = _flagged_stream(spark, landing, as_of, files_per_trigger)
    agg = (flagged.withWatermark("event_time", LATENESS)
           .groupBy(F.window("event_time", "1 hour"), "region").agg(*summary_aggregates())
           .select(F.col("window.start").alias("incident_hour"), "region",
                   *[c for c in ("total_events", "brute_force_count", "escalation_count",
                                 "impossible_travel_count", "large_export_count")]))
    q = (agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def read_hourly_summary(spark: SparkSession, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The hourly summary table from the upserted window counts."""
    rows = read_upserted(spark, table, ["incident_hour", "region"])
    return rows.withColumn("summary_generated_at", as_timestamp(as_of))


def alerts(spark: SparkSession, security_landing: str, admin_landing: str, table: str,
           checkpoint: str, as_of: str = DEFAULT_AS_OF, files_per_trigger: int = 50) -> None:
    """Keep the five alert rules up to date over the security and admin streams.

    Both streams are mapped to one (rule, user, region, service) key and one
    update-mode aggregate counts them; alert keys are never evicted.
    """
    flagged = _flagged_stream(spark, security_landing, as_of, files_per_trigger)
    admin = staging.flag_admin_events(staging.stage_admin_events(
        landed_stream(spark, admin_landing, "admin_events", files_per_trigger)), as_of)
    events = detect.rule_events(flagged).unionByName(detect.config_change_events(admin))
    agg = detect.count_events(events)
    q = (agg.writeStream.outputMode("update").foreachBatch(upsert_sink(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def read_alerts(spark: SparkSession, table: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The alerts table from the upserted rule counts, in the batch table's columns."""
    counts = read_upserted(spark, table, list(detect.ALERT_KEYS))
    return detect.finish_alerts(counts, as_of).select(*ALERT_COLUMNS)


def _stream_band_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
                      lo: int, hi: int, keys=(), residual=None) -> DataFrame:
    """Watermarked stream-stream form of :func:`tidewatch.operators.bandjoin.band_join`.

    The equi-join is on the same time bucket; the band is stated both on
    whole epoch seconds (exact) and on the timestamps themselves, which lets
    Spark drop join state once the watermark has passed the band.
    """
    width = max(hi - lo, 1)
    lsec, rsec = F.unix_timestamp(left_ts), F.unix_timestamp(right_ts)
    lft = left.withColumn("_lb", F.floor(lsec / width))
    rgt = right.withColumn("_rb", F.explode(F.sequence(F.floor((rsec + lo) / width),
                                                       F.floor((rsec + hi) / width))))
    cond = ((F.col("_lb") == F.col("_rb"))
            & (F.col(left_ts) >= F.col(right_ts) + F.expr(f"INTERVAL {lo} SECONDS"))
            & (F.col(left_ts) <= F.col(right_ts) + F.expr(f"INTERVAL {hi} SECONDS"))
            & (F.unix_timestamp(left_ts) - F.unix_timestamp(right_ts)).between(lo, hi))
    for lk, rk in keys:
        cond = cond & (F.col(lk) == F.col(rk))
    if residual is not None:
        cond = cond & residual
    return lft.join(rgt, cond, "inner").drop("_lb", "_rb")


RUN_TIES = ("pipeline_name", "region", "status", "start_time", "end_time", "duration_seconds",
            "records_processed", "error_message", "trigger_type")


def _valid_run_copies(spark: SparkSession, landing: str, files: int) -> DataFrame:
    """Landed runs that pass the cleaning rules, with the identity of each landed copy."""
    runs = landed_stream(spark, landing, "pipeline_logs", files).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    rule = RULES["pipeline_logs"]
    parsed = runs.withColumn("_start", parse_time_text("start_time"))
    ok = F.col("_start").isNotNull()
    for c in rule.required:
        ok = ok & F.col(c).isNotNull()
    return parsed.filter(ok)


def correlations(spark: SparkSession, security_landing: str, admin_landing: str,
                 runs_landing: str, pairs_table: str, runs_table: str, checkpoint: str,
                 as_of: str = DEFAULT_AS_OF, files_per_trigger: int = 50) -> None:
    """Emit the three correlation rules from the run, admin and security streams.

    All streams carry an event-time watermark ``LATENESS`` behind the newest
    event, and every join states its band on the watermarked times, so join
    state is dropped once no pair can form.  Pairs are appended per batch.
    Runs may be re-sent with corrections, so every config-change pair keeps
    the identity of the run copy it came from, and the valid run copies are
    recorded too; :func:`read_correlations` keeps the pairs of each run's
    latest copy, as the batch cleaner does.
    """
    wm = LATENESS
    copies = _valid_run_copies(spark, runs_landing, files_per_trigger)
    copy_rows = copies.select("run_id", "landed_at", "source_file", *RUN_TIES, "_file", "_row")
    _run(file_sink(copy_rows, runs_table, f"{checkpoint}/runs"))

    failed = copies.select(
        F.col("run_id").alias("r_run_id"),
        F.lower(F.trim("pipeline_name")).alias("r_pipeline_name"),
        F.col("_start").alias("r_start_time"),
        F.lower(F.trim("error_message")).alias("r_error_message"),
        F.col("_file").alias("_run_file"), F.col("_row").alias("_run_row"),
        F.lower(F.trim("status")).alias("_status"),
    ).filter(F.col("_status") == "failed").drop("_status").withWatermark("r_start_time", wm)
    admin = staging.flag_admin_events(staging.stage_admin_events(
        landed_stream(spark, admin_landing, "admin_events", files_per_trigger)), as_of)
    changed = (F.col("action") == "config_changed") | F.col("is_config_change")
    changes = admin.filter(changed).select(
        F.col("admin_event_id").alias("a_id"), F.col("admin_user").alias("a_user"),
        F.col("action").alias("a_action"), F.col("target_service").alias("a_target"),
        F.col("event_time").alias("a_time"),
        F.regexp_extract("target_service", correlate.SERVICE_JOB_PATTERN, 0).alias("a_part")
    ).withWatermark("a_time", wm)
    j2 = _stream_band_join(failed, changes, "r_start_time", "a_time", 0, 1800,
                           residual=F.col("r_pipeline_name").contains(F.col("a_part")))
    cfg = correlate.config_change_rows(j2, as_of)

    def labelled(label: str, p: str) -> DataFrame:
        flagged = _flagged_stream(spark, security_landing, as_of, files_per_trigger, label)
        return flagged.select(
            F.col("event_id").alias(f"{p}_id"), F.col("user_email").alias(f"{p}_user"),
            F.col("event_time").alias(f"{p}_time")).withWatermark(f"{p}_time", wm)

    lat = _stream_band_join(labelled("api_token_rotation", "t"),
                            labelled("privilege_escalation", "e"), "t_time", "e_time", 0, 600,
                            keys=[("t_user", "e_user")])
    lat = correlate.security_pair_rows(lat, "CORR2_", "lateral_movement",
                                   "privilege_escalation_then_token_rotation", "e", "t",
                                   F.unix_timestamp("t_time") - F.unix_timestamp("e_time"), 0.88,
                                   "Check the new rights and rotated tokens of %s", as_of)
    exf = _stream_band_join(labelled("large_data_export", "x"), labelled("impossible_travel", "v"),
                            "x_time", "v_time", -7199, 7199)
    exf = correlate.security_pair_rows(exf, "CORR3_", "data_exfiltration",
                                   "large_export_with_impossible_travel", "x", "v",
                                   F.abs(F.unix_timestamp("x_time") - F.unix_timestamp("v_time")),
                                   0.85, "Verify the data export made by %s and the sign-in "
                                   "locations", as_of)
    no_copy = [F.lit(None).cast("string").alias("_run_file"),
               F.lit(None).cast("long").alias("_run_row")]
    pairs = cfg.unionByName(lat.select("*", *no_copy)).unionByName(exf.select("*", *no_copy))
    _run(file_sink(pairs, pairs_table, f"{checkpoint}/pairs"))


def read_correlations(spark: SparkSession, pairs_table: str, runs_table: str) -> DataFrame:
    """Correlation pairs, config-change pairs restricted to each run's latest landed copy."""
    pairs = spark.read.parquet(pairs_table)
    copies = spark.read.parquet(runs_table)
    w = Window.partitionBy("run_id").orderBy(
        F.col("landed_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in RUN_TIES], "_file", "_row")
    latest = (copies.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
              .select(F.col("run_id").alias("pipeline_run_id"), F.col("_file").alias("_run_file"),
                      F.col("_row").alias("_run_row")))
    cfg = pairs.filter(F.col("_run_file").isNotNull()).join(
        latest, ["pipeline_run_id", "_run_file", "_run_row"], "left_semi")
    rest = pairs.filter(F.col("_run_file").isNull())
    return cfg.unionByName(rest).select(*correlate.CORRELATION_COLUMNS)
