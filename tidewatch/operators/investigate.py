"""Investigation jobs: login bursts, region hops, risky exports, failure evidence,
failure triage and run baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import CRITICAL_JOBS, FAILURE_CAUSES
from tidewatch.functions import epoch_seconds, parse_time_text
from tidewatch.operators.bandjoin import LEFT_PART, RIGHT_PART, band_gap_seconds, split_dense
from tidewatch.operators.staging import SECURITY_FLAG_COLUMNS
from tidewatch.operators.windows import (BUCKET, OWN, SEC, replicate_by_time,
                                         trailing_baseline, trailing_counts)
from tidewatch.session import materialize


def login_failure_bursts(logs: DataFrame, key: str = "source_ip", n: int = 10,
                         within: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Failed logins completing ``n`` or more failures of one key within ``within`` s.

    ``followed_by_success`` tells whether a successful login with the same key
    came in the ``within`` seconds after.  Logins are first counted per key and
    second, so a frame holds at most one row for each of its seconds however busy
    an address is; the counts then go back to the failures of that second.
    """
    kind, second = F.col("event_type"), F.date_trunc("second", "event_time").alias("_second")
    logins = logs.filter(F.col(key).isNotNull() & kind.isin("login_failure", "login_success"))
    counts = logins.groupBy(F.col(key).alias("key_value"), second).agg(
        F.count_if(kind == "login_failure").alias("_fail"), F.count_if(kind == "login_success").alias("_ok"))
    rows = replicate_by_time(counts, "_second", back=within, ahead=within, bucket_seconds=bucket_seconds)
    w = Window.partitionBy("key_value", BUCKET).orderBy(SEC)
    bursts = rows.withColumns({
        "failures_in_window": F.sum("_fail").over(w.rangeBetween(-within, 0)),
        "followed_by_success": F.coalesce(F.sum("_ok").over(w.rangeBetween(1, within)), F.lit(0)) > 0})
    bursts = bursts.filter(F.col(OWN) & (F.col("_fail") > 0) & (F.col("failures_in_window") >= n)).select(
        "key_value", "_second", "failures_in_window", "followed_by_success")
    failures = logins.filter(kind == "login_failure").select(
        "event_id", F.col(key).alias("key_value"), "event_time", second)
    return failures.join(bursts, ["key_value", "_second"]).select(
        "event_id", "key_value", "event_time", "failures_in_window", "followed_by_success")


def region_hops(logs: DataFrame, within: int = 3600, bucket_seconds: int = 600) -> DataFrame:
    """Consecutive events of one user in different regions less than ``within`` s apart.

    Each user's events are put in order within short buckets of time, so a busy user's
    history spreads over many tasks.  Then the first event of a bucket looks for the one
    before it among the first and last events of that day's buckets, of which there are at
    most two for each bucket however busy the user is.
    """
    event = ["event_time", "event_id", "region"]
    rows = logs.filter(F.col("user_email").isNotNull() & F.col("region").isNotNull()).select(
        "user_email", *event, F.floor(epoch_seconds("event_time") / bucket_seconds).alias(BUCKET))
    in_bucket = Window.partitionBy("user_email", BUCKET).orderBy("event_time", "event_id")
    before = F.lag(F.struct(*event))
    rows = rows.withColumns({"_prev": before.over(in_bucket), "_last": F.lead(F.lit(True)).over(in_bucket).isNull()})
    gap = epoch_seconds("event_time") - epoch_seconds("_prev.event_time")
    hop = (F.col("_prev.region") != F.col("region")) & (gap < within)
    # Hops within a bucket stay with it; only its first and last events meet those of other buckets.
    edge = F.col("_prev").isNull() | F.col("_last")
    rows = rows.filter(edge | hop).withColumn("_within", F.when(~edge, F.col(BUCKET)))
    rows = replicate_by_time(rows, "event_time", back=within, ahead=0, bucket_seconds=max(86400, within))
    in_day = Window.partitionBy("user_email", BUCKET, "_within").orderBy("event_time", "event_id")
    return rows.withColumn("_prev", F.coalesce("_prev", before.over(in_day))).filter(F.col(OWN) & hop).select(
        "user_email", F.col("_prev.event_id").alias("from_event_id"),
        F.col("event_id").alias("to_event_id"), F.col("_prev.region").alias("from_region"),
        F.col("region").alias("to_region"), F.col("_prev.event_time").alias("from_time"),
        F.col("event_time").alias("to_time"), gap.cast("bigint").alias("gap_seconds"))


PERMISSION_ACTIONS = ("permission_added", "iam_policy_updated", "bucket_policy_updated")
RISKY_LOGIN_TYPES = ("login_failure", "mfa_failure", "role_assumed")
TOKEN_USE_TYPES = ("token_used", "token_failed_auth")
EXTERNAL_DESTINATIONS = ("external_sftp", "email_attachment", "api_client")
INTERNAL_DOMAIN = "@corp.example"


def export_reasons(exports: DataFrame) -> DataFrame:
    """Valid-time exports with the list of reasons that make each risky."""
    reasons = F.array_compact(F.array(
        F.when(F.col("risk_level").isin("high", "critical"), F.lit("high_risk")),
        F.when((F.col("rows_exported") > 100000) | (F.col("file_size_mb") > 250),
               F.lit("large")),
        F.when(F.col("destination").isin(list(EXTERNAL_DESTINATIONS)), F.lit("external")),
        F.when(~F.col("user_email").endswith(INTERNAL_DOMAIN), F.lit("vendor"))))
    return (exports.withColumn("export_time", parse_time_text("export_time"))
            .filter(F.col("export_time").isNotNull())
            .withColumn("reasons", reasons))


def suspicious_exports(exports: DataFrame, admin: DataFrame, logs: DataFrame,
                       tokens: DataFrame, within: int = 3600) -> DataFrame:
    """Risky exports with the same user's permission, risky-login and token events before."""
    risky = export_reasons(exports).filter(F.size("reasons") > 0).select(
        "export_id", "user_email", "export_time", "reasons")
    return _with_activity(risky, admin, logs, tokens, within)


def _with_activity(exports: DataFrame, admin: DataFrame, logs: DataFrame, tokens: DataFrame,
                   within: int) -> DataFrame:
    """``exports`` with counts of the user's events in the ``within`` seconds before."""
    perms = admin.filter(F.col("action").isin(list(PERMISSION_ACTIONS))).select(
        F.col("admin_user").alias("key"), F.col("event_time").alias("time"))
    logins = logs.filter(F.col("event_type").isin(list(RISKY_LOGIN_TYPES))
                         & (F.col("risk_score") >= 50)).select(
        F.col("user_email").alias("key"), F.col("event_time").alias("time"))
    toks = tokens.filter(F.col("event_type").isin(list(TOKEN_USE_TYPES))).select(
        F.col("user_email").alias("key"), parse_time_text("event_time").alias("time")
    ).filter(F.col("time").isNotNull())
    return trailing_counts(exports, "user_email", "export_time",
                           {"permission_events": perms, "risky_logins": logins,
                            "token_events": toks}, within)


SENSITIVE_DATASETS = ("customer_profiles", "payments_curated")
EXTERNAL_DESTINATIONS = ("external_sftp", "email_attachment", "api_client")


def triage_exports(exports: DataFrame, unusual: DataFrame, admin: DataFrame, logs: DataFrame,
                   tokens: DataFrame, within: int = 3600, domain: str = "@corp.example") -> DataFrame:
    """Severity of every risky or unusually large export, with the findings behind it.

    ``unusual`` holds the export_id of exports above their user's baseline.  Any
    finding makes an export critical; users outside ``domain`` are external.
    """
    large = unusual.select("export_id").distinct().withColumn("_large", F.lit(True))
    chosen = (export_reasons(exports).join(large, "export_id", "left")
              .filter((F.size("reasons") > 0) | F.col("_large"))
              .select("export_id", "user_email", "export_time", "dataset_name", "destination", "_large"))
    found = {
        "sensitive_external": (F.col("dataset_name").isin(list(SENSITIVE_DATASETS))
                               & F.col("destination").isin(list(EXTERNAL_DESTINATIONS))),
        "suspicious_activity": F.col("permission_events") + F.col("risky_logins") > 0,
        "external_vendor": ~F.col("user_email").endswith(domain),
        "unusual_volume": F.col("_large"),
    }
    findings = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in found.items()]))
    return (_with_activity(chosen, admin, logs, tokens, within).withColumn("findings", findings)
            .select("export_id", "user_email", "export_time", "dataset_name", "destination", "findings",
                    F.when(F.size("findings") > 0, "critical").otherwise("medium").alias("severity")))


TIMELINE_COLUMNS = ("run_id", "source", "event_id", "event_time", "event_type", "actor",
                    "seconds_before")


def _evidence(admin: DataFrame, tokens: DataFrame, flagged: DataFrame) -> list[DataFrame]:
    """Admin, token and suspicious security events in common columns; the last have no job."""
    adm = admin.select(F.lit("admin").alias("e_source"), F.col("admin_event_id").alias("e_id"),
                       F.col("event_time").alias("e_time"), F.col("action").alias("e_type"),
                       F.col("admin_user").alias("e_actor"),
                       F.col("target_service").alias("e_job"))
    tok = tokens.select(F.lit("token").alias("e_source"), F.col("token_event_id").alias("e_id"),
                        parse_time_text("event_time").alias("e_time"),
                        F.col("event_type").alias("e_type"), F.col("user_email").alias("e_actor"),
                        F.col("service_name").alias("e_job"))
    any_flag = F.greatest(*[F.col(c) for c in SECURITY_FLAG_COLUMNS])
    sec = flagged.filter(any_flag).select(
        F.lit("security").alias("e_source"), F.col("event_id").alias("e_id"),
        F.col("event_time").alias("e_time"), F.col("event_type").alias("e_type"),
        F.col("user_email").alias("e_actor"))
    return [adm, tok, sec]


def failure_evidence_timeline(runs: DataFrame, admin: DataFrame, tokens: DataFrame,
                              flagged: DataFrame, within: int = 1800) -> DataFrame:
    """Per failed run, the admin, token and suspicious security events ``within`` s before it.

    ``runs`` has one row per run.  Events are numbered before they meet the runs: in the
    order of all events that concern a job, those in the window of one run follow each
    other, so their numbers are their places less the place where the window opens.
    Pairs of run and event, which grow faster than both, are then neither sent nor sorted.
    """
    width = max(within, 1)
    start, time = epoch_seconds("r_start"), epoch_seconds("e_time")
    failed = runs.filter(F.col("status") == "failed").select(
        F.col("run_id").alias("r_id"), F.col("pipeline_name").alias("_job"),
        F.col("start_time").alias("r_start"), F.floor(start / width).alias(BUCKET),
        (start - within).alias(SEC), F.lit(False).alias("_event"))
    adm, tok, sec = [df.withColumns({SEC: time, "_event": F.lit(True), BUCKET: F.explode(F.sequence(
        F.floor(time / width), F.floor((time + within) / width)))}) for df in _evidence(admin, tokens, flagged)]
    # Security events concern every job with a failed run near them, the others their own job.
    near = failed.select(BUCKET, "_job").distinct()
    own = adm.unionByName(tok).withColumnRenamed("e_job", "_job").join(near, [BUCKET, "_job"], "left_semi")
    rows = failed.unionByName(own.unionByName(sec.join(near, BUCKET)), allowMissingColumns=True)
    order = Window.partitionBy(BUCKET, "_job").orderBy(
        SEC, "_event", "e_time", "e_source", "e_id", "e_type", "e_actor").rowsBetween(Window.unboundedPreceding, 0)
    placed = materialize(rows.withColumn("_place", F.count_if("_event").over(order)))

    opened = placed.filter(~F.col("_event")).select(
        "r_id", "r_start", F.col(BUCKET).alias("r_bucket"), F.col("_job").alias("r_job"), F.col("_place").alias("r_place"))
    events = placed.filter("_event").drop("r_id", "r_start", SEC, "_event")
    opened, events = split_dense(opened, events, ["r_bucket", "r_job"], [BUCKET, "_job"])
    pairs = opened.join(events, (F.col("r_bucket") == F.col(BUCKET)) & F.col("r_job").eqNullSafe(F.col("_job"))
                        & (F.col(LEFT_PART) == F.col(RIGHT_PART))
                        & (F.col("_place") > F.col("r_place")) & (time <= start))
    return pairs.select(
        F.col("r_id").alias("run_id"), (F.col("_place") - F.col("r_place")).cast("int").alias("seq"),
        F.col("e_source").alias("source"), F.col("e_id").alias("event_id"), F.col("e_time").alias("event_time"),
        F.col("e_type").alias("event_type"), F.col("e_actor").alias("actor"),
        band_gap_seconds("r_start", "e_time").cast("bigint").alias("seconds_before"))


def evidence_counts(runs: DataFrame, admin: DataFrame, tokens: DataFrame, flagged: DataFrame,
                    within: int = 1800) -> DataFrame:
    """(run_id, admin_evidence, token_evidence, security_evidence) of every failed run.

    The counts are those of the rows in :func:`failure_evidence_timeline`, but come
    from running sums over time, so their cost does not grow with the pairs.
    """
    adm, tok, sec = _evidence(admin, tokens, flagged)
    failed = runs.filter(F.col("status") == "failed").select(
        "run_id", "pipeline_name", "start_time", F.lit("any").alias("every_job"))
    by_job = trailing_counts(failed, "pipeline_name", "start_time", {
        name: df.select(F.col("e_job").alias("key"), F.col("e_time").alias("time"))
        for name, df in (("admin_evidence", adm), ("token_evidence", tok))}, within)
    events = sec.select(F.lit("any").alias("key"), F.col("e_time").alias("time"))
    return trailing_counts(by_job, "every_job", "start_time", {"security_evidence": events},
                           within).drop("pipeline_name", "start_time", "every_job")


def failure_cause():
    """Cause class of a failed run from its error message; ``unknown`` otherwise."""
    cause = F.lit("unknown")
    for name, errors in reversed(FAILURE_CAUSES):
        cause = F.when(F.col("error_message").isin(list(errors)), F.lit(name)).otherwise(cause)
    return cause


def triage_failures(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Likely cause, evidence counts and severity of every failed run.

    ``counts`` comes from :func:`evidence_counts`.
    """
    failed = runs.filter(F.col("status") == "failed").select(
        "run_id", "pipeline_name", "start_time", "error_message")
    out = failed.join(counts, "run_id", "left").fillna(
        0, ["admin_evidence", "token_evidence", "security_evidence"])
    out = out.withColumn("cause", failure_cause())
    critical = ((F.col("admin_evidence") + F.col("token_evidence")
                 + F.col("security_evidence") > 0)
                | F.col("cause").isin("access", "token")
                | F.col("pipeline_name").isin(list(CRITICAL_JOBS)))
    return out.select("run_id", "pipeline_name", "start_time", "error_message", "cause",
                      F.col("admin_evidence").cast("bigint").alias("admin_evidence"),
                      F.col("token_evidence").cast("bigint").alias("token_evidence"),
                      F.col("security_evidence").cast("bigint").alias("security_evidence"),
                      F.when(critical, "critical").otherwise("medium").alias("severity"))


def baseline_anomalies(runs: DataFrame, metric: str = "records_processed", lookback: int = 20,
                       z: float = 3.0, min_history: int = 5,
                       block_rows: int = 100000) -> DataFrame:
    """Runs whose metric lies more than ``z`` sample deviations from the previous ``lookback``."""
    base = runs.filter(F.col("start_time").isNotNull()).select(
        "run_id", "pipeline_name", "start_time", F.col(metric).cast("double").alias("value"))
    out = trailing_baseline(base, ["pipeline_name"], "start_time", "run_id", lookback,
                            min_history, block_rows)
    return out.filter(F.abs(F.col("z_score")) > z).select(
        "run_id", "pipeline_name", "start_time", "value", "baseline_mean", "baseline_stddev",
        "z_score")


def failure_cause_summary(triage: DataFrame) -> DataFrame:
    """Failed runs per (job, cause, severity) and those with any nearby evidence."""
    evidence = F.col("admin_evidence") + F.col("token_evidence") + F.col("security_evidence")
    return (triage.groupBy("pipeline_name", "cause", "severity")
            .agg(F.count(F.lit(1)).alias("failed_runs"),
                 F.count_if(evidence > 0).alias("runs_with_evidence"))
            .orderBy(F.col("failed_runs").desc(), "pipeline_name", "cause", "severity"))
