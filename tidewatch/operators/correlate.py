"""Correlation rules: link job failures and security events in time.

Each rule is a band join (:mod:`tidewatch.operators.bandjoin`) that emits every
matching pair as one row of the shared fourteen-column correlations table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.functions import as_timestamp, parse_time_text
from tidewatch.operators.bandjoin import band_gap_seconds, band_join
from tidewatch.session import materialize as checkpointed

CORRELATION_COLUMNS = (
    "correlation_id", "correlation_type", "pipeline_run_id", "pipeline_name",
    "pipeline_failed_at", "error_message", "security_event_id", "security_event_type",
    "security_event_at", "involved_user", "time_diff_minutes", "confidence_score",
    "recommendation", "correlated_at",
)

# Pattern that picks the job name out of a service name such as orders-pipeline.
SERVICE_JOB_PATTERN = r"(\w+)-pipeline"


def _failed_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("status") == "failed").select(
        F.col("run_id").alias("r_run_id"), F.col("pipeline_name").alias("r_pipeline_name"),
        F.col("start_time").alias("r_start_time"),
        F.col("error_message").alias("r_error_message"))


def _config_changes(flagged_admin: DataFrame) -> DataFrame:
    changed = (F.col("action") == "config_changed") | F.col("is_config_change")
    return flagged_admin.filter(changed).select(
        F.col("admin_event_id").alias("a_id"), F.col("admin_user").alias("a_user"),
        F.col("action").alias("a_action"), F.col("target_service").alias("a_target"),
        F.col("event_time").alias("a_time"))


def _advice(template: str, *values: str) -> Column:
    """``template`` with its %s replaced by the columns ``values``, NULL shown as null.

    It is made for every pair, where ``format_string`` would take much of the time.
    """
    first, *others = template.split("%s")
    return F.concat(F.lit(first), *[part for value, text in zip(values, others, strict=True)
                                    for part in (F.coalesce(F.col(value), F.lit("null")), F.lit(text))])


def _finish(df: DataFrame) -> DataFrame:
    """The fourteen correlation columns, plus any ``_run_*`` copy identity columns."""
    return df.select(*CORRELATION_COLUMNS, *[c for c in df.columns if c.startswith("_run_")])


def correlate_config_failure(runs: DataFrame, flagged_admin: DataFrame,
                             as_of: str = DEFAULT_AS_OF, match: str = "loose",
                             within: int = 1800) -> DataFrame:
    """Failed runs paired with config changes up to ``within`` seconds before their start.

    ``match='loose'`` is the default rule: the job name must contain the
    ``<word>-pipeline`` part of the target service, which is empty (and so
    matches every job) for services without that suffix.  ``match='exact'``
    requires the target service to equal the job name, and joins on it.
    """
    runs_f = _failed_runs(runs)
    changes = _config_changes(flagged_admin)
    if match == "exact":
        pairs = band_join(runs_f, changes, "r_start_time", "a_time", 0, within,
                          keys=[("r_pipeline_name", "a_target")])
    elif match == "loose":
        part = F.regexp_extract(F.col("a_target"), SERVICE_JOB_PATTERN, 0)
        pairs = band_join(runs_f, changes.withColumn("a_part", part), "r_start_time", "a_time",
                          0, within, residual=F.col("r_pipeline_name").contains(F.col("a_part")))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return config_change_rows(pairs, as_of)


def config_change_rows(pairs: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Correlation rows from (failed run, config change) pairs of ``r_*`` and ``a_*`` columns."""
    gap = band_gap_seconds("r_start_time", "a_time")
    return _finish(pairs.select(
        F.concat(F.lit("CORR1_"), "r_run_id", F.lit("_"), "a_id").alias("correlation_id"),
        F.lit("security_to_pipeline").alias("correlation_type"),
        F.col("r_run_id").alias("pipeline_run_id"),
        F.col("r_pipeline_name").alias("pipeline_name"),
        F.col("r_start_time").alias("pipeline_failed_at"),
        F.col("r_error_message").alias("error_message"),
        F.col("a_id").alias("security_event_id"),
        F.col("a_action").alias("security_event_type"),
        F.col("a_time").alias("security_event_at"),
        F.col("a_user").alias("involved_user"),
        (gap / F.lit(60.0)).alias("time_diff_minutes"),
        F.lit(0.90).alias("confidence_score"),
        _advice("Review the recent change to %s made by %s before rerunning the job",
                "a_target", "a_user").alias("recommendation"),
        as_timestamp(as_of).alias("correlated_at"),
        *[c for c in pairs.columns if c.startswith("_run_")]))


def _labelled(flagged: DataFrame, label: str, prefix: str) -> DataFrame:
    return flagged.filter(F.col("event_type") == label).select(
        F.col("event_id").alias(f"{prefix}_id"), F.col("user_email").alias(f"{prefix}_user"),
        F.col("event_time").alias(f"{prefix}_time"))


def security_pair_rows(pairs: DataFrame, corr_prefix: str, corr_type: str, event_type: str,
                       first: str, second: str, gap, confidence: float, advice: str,
                       as_of: str) -> DataFrame:
    """Correlation rows from pairs of two labelled security events (``first`` is reported)."""
    null_text = F.lit(None).cast("string")
    return _finish(pairs.select(
        F.concat(F.lit(corr_prefix), f"{first}_id", F.lit("_"), f"{second}_id")
        .alias("correlation_id"),
        F.lit(corr_type).alias("correlation_type"),
        null_text.alias("pipeline_run_id"), null_text.alias("pipeline_name"),
        F.lit(None).cast("timestamp").alias("pipeline_failed_at"),
        null_text.alias("error_message"),
        F.col(f"{first}_id").alias("security_event_id"),
        F.lit(event_type).alias("security_event_type"),
        F.col(f"{first}_time").alias("security_event_at"),
        F.col(f"{first}_user").alias("involved_user"),
        (gap / F.lit(60.0)).alias("time_diff_minutes"),
        F.lit(confidence).alias("confidence_score"),
        _advice(advice, f"{first}_user").alias("recommendation"),
        as_timestamp(as_of).alias("correlated_at")))


def lateral_movement_pairs(flagged: DataFrame, within: int = 600) -> DataFrame:
    """Each escalation (``e_*``) with the same user's token rotations (``t_*``) up to ``within`` s later."""
    esc = _labelled(flagged, "privilege_escalation", "e")
    rot = _labelled(flagged, "api_token_rotation", "t")
    return band_join(rot, esc, "t_time", "e_time", 0, within, keys=[("t_user", "e_user")])


def correlate_lateral_movement(flagged: DataFrame, as_of: str = DEFAULT_AS_OF,
                               within: int = 600) -> DataFrame:
    """Privilege escalations followed by a token rotation of the same user within ``within`` s."""
    return security_pair_rows(lateral_movement_pairs(flagged, within), "CORR2_", "lateral_movement",
                          "privilege_escalation_then_token_rotation", "e", "t",
                          band_gap_seconds("t_time", "e_time"), 0.88,
                          "Check the new rights and rotated tokens of %s", as_of)


def correlate_exfiltration(flagged: DataFrame, as_of: str = DEFAULT_AS_OF,
                           within: int = 7200, same_user: bool = False) -> DataFrame:
    """Large exports and impossible-travel events less than ``within`` s apart, either order."""
    exp = _labelled(flagged, "large_data_export", "x")
    trv = _labelled(flagged, "impossible_travel", "v")
    keys = [("x_user", "v_user")] if same_user else []
    pairs = band_join(exp, trv, "x_time", "v_time", -(within - 1), within - 1, keys=keys)
    return security_pair_rows(pairs, "CORR3_", "data_exfiltration",
                          "large_export_with_impossible_travel", "x", "v",
                          F.abs(band_gap_seconds("x_time", "v_time")), 0.85,
                          "Verify the data export made by %s and the sign-in locations", as_of)


def correlate_brute_force_failure(runs: DataFrame, flagged: DataFrame,
                                  as_of: str = DEFAULT_AS_OF, within: int = 3600) -> DataFrame:
    """Failed runs paired with every brute-force event in the ``within`` seconds before."""
    runs_f = _failed_runs(runs)
    brute = _labelled(flagged, "brute_force", "b")
    pairs = band_join(runs_f, brute, "r_start_time", "b_time", 0, within)
    gap = band_gap_seconds("r_start_time", "b_time")
    return _finish(pairs.select(
        F.concat(F.lit("CORR4_"), "r_run_id", F.lit("_"), "b_id").alias("correlation_id"),
        F.lit("brute_force_before_failure").alias("correlation_type"),
        F.col("r_run_id").alias("pipeline_run_id"),
        F.col("r_pipeline_name").alias("pipeline_name"),
        F.col("r_start_time").alias("pipeline_failed_at"),
        F.col("r_error_message").alias("error_message"),
        F.col("b_id").alias("security_event_id"),
        F.lit("brute_force").alias("security_event_type"),
        F.col("b_time").alias("security_event_at"),
        F.col("b_user").alias("involved_user"),
        (gap / F.lit(60.0)).alias("time_diff_minutes"),
        F.lit(0.75).alias("confidence_score"),
        _advice("Check whether the login attack on %s reached the job's credentials",
                "b_user").alias("recommendation"),
        as_timestamp(as_of).alias("correlated_at")))


TOKEN_FAILURE_TYPES = ("token_expired", "token_revoked", "token_rotated", "token_failed_auth")


def correlate_token_failure(runs: DataFrame, tokens: DataFrame, within: int = 1800) -> DataFrame:
    """Failed runs paired with expiries, revocations, rotations or refusals of that job's tokens."""
    runs_f = _failed_runs(runs)
    tok = tokens.filter(F.col("event_type").isin(list(TOKEN_FAILURE_TYPES))).select(
        F.col("token_event_id").alias("k_id"), F.col("token_id").alias("k_token"),
        F.col("event_type").alias("k_type"), F.col("service_name").alias("k_service"),
        parse_time_text("event_time").alias("k_time"))
    pairs = band_join(runs_f, tok, "r_start_time", "k_time", 0, within,
                      keys=[("r_pipeline_name", "k_service")])
    return pairs.select(
        F.col("r_run_id").alias("run_id"), F.col("r_pipeline_name").alias("pipeline_name"),
        F.col("r_start_time").alias("failed_at"), F.col("k_id").alias("token_event_id"),
        F.col("k_token").alias("token_id"), F.col("k_type").alias("token_event_type"),
        F.col("k_time").alias("token_event_at"),
        (band_gap_seconds("r_start_time", "k_time") / F.lit(60.0)).alias("minutes_before"))


SECURITY_PAIR_LABELS = ("privilege_escalation", "api_token_rotation", "large_data_export",
                        "impossible_travel")


def all_correlations(runs: DataFrame, flagged_admin: DataFrame, flagged_logs: DataFrame,
                     as_of: str = DEFAULT_AS_OF, materialize: bool | None = None) -> DataFrame:
    """The correlations table: config-change, lateral-movement and exfiltration pairs.

    The two security rules read four labelled views of the security table.
    The labelled rows (a small fraction) are filtered once and checkpointed
    (by default when the session has a checkpoint folder), so the large table
    is scanned once, not four times.
    """
    labelled = flagged_logs.filter(F.col("event_type").isin(list(SECURITY_PAIR_LABELS))).select(
        "event_id", "event_type", "user_email", "event_time")
    labelled = checkpointed(labelled, materialize)
    return (correlate_config_failure(runs, flagged_admin, as_of)
            .unionByName(correlate_lateral_movement(labelled, as_of))
            .unionByName(correlate_exfiltration(labelled, as_of)))


def correlation_records(corr: DataFrame) -> DataFrame:
    """The served gold projection of the correlations table (fourteen columns)."""
    return corr.select(*CORRELATION_COLUMNS)


def correlation_summary(corr: DataFrame) -> DataFrame:
    """Count, mean and highest confidence per correlation type, most frequent first."""
    return (corr.groupBy("correlation_type")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("confidence_score").alias("avg_confidence"),
                 F.max("confidence_score").alias("max_confidence"))
            .orderBy(F.col("count").desc(), F.col("correlation_type").asc()))


def correlation_signals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Correlations raised, changed or withdrawn between two states of the correlations table.

    A correlation has changed if its distinct rows differ, apart from when it was
    computed and its advice.  Rows are compared by a digest, made where they lie, so only
    ids and digests are shuffled, and only once.
    """
    columns = [c for c in new.columns if c not in ("correlated_at", "recommendation")]
    # NULLs do not enter a hash, so it also takes where they stand.
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("_digest")
    sides = [df.select("correlation_id", "correlation_type", digest, F.lit(side).alias("_old"))
             for df, side in ((old, True), (new, False))]
    rows = sides[0].unionByName(sides[1]).repartition("correlation_id").groupBy("correlation_id", "_digest").agg(
        F.max("correlation_type").alias("correlation_type"),
        F.bool_or("_old").alias("_old"), F.bool_or(~F.col("_old")).alias("_new"))
    found = rows.groupBy("correlation_id").agg(
        F.max("correlation_type").alias("correlation_type"), F.bool_or("_old").alias("_was"),
        F.bool_or("_new").alias("_is"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
    signal = F.when(~F.col("_was"), "raised").when(~F.col("_is"), "withdrawn").otherwise("changed")
    return found.filter("_differs").select("correlation_id", "correlation_type", signal.alias("signal"))


def apply_signals(old: DataFrame, new: DataFrame, signals: DataFrame) -> DataFrame:
    """``old`` with the signalled correlations taken from ``new``, or left out if withdrawn."""
    current = signals.filter(F.col("signal") != "withdrawn")
    return (old.join(signals, "correlation_id", "left_anti")
            .unionByName(new.join(current, "correlation_id", "left_semi")))
