"""Stretches of related events: job outages, attack chains, and runs around a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import ACCEPTED_CURRENCIES, DEFAULT_AS_OF
from tidewatch.functions import as_timestamp, parse_time_text
from tidewatch.operators.bandjoin import interval_join
from tidewatch.operators.windows import (counts_until, dense_positions, series_by_gap,
                                         trailing_counts)
from tidewatch.session import materialize

ATTACK_STAGES = ("api_token_rotation", "brute_force", "impossible_travel", "large_data_export",
                 "privilege_escalation")
CONFIG_ACTIONS = ("config_changed", "config_change")
TOKEN_FAILURES = ("token_expired", "token_revoked", "token_failed_auth")


def job_outages(runs: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a job, and the run that ended it.

    A failed run's position among all runs less its position among the failed ones
    is the same throughout a series.  Both positions are numbered per job and day,
    so a job with most of the runs still spreads over many tasks.
    """
    # Runs without a job name form a group of their own.
    job = F.coalesce(F.concat(F.lit("="), "pipeline_name"), F.lit(""))
    placed = dense_positions(
        runs.select("run_id", "pipeline_name", "start_time", "status", "error_message",
                    job.alias("_job")),
        ["_job"], "start_time", "run_id").withColumnRenamed("_pos", "_place")
    failed = dense_positions(placed.filter(F.col("status") == "failed"), ["_job"],
                             "start_time", "run_id")
    series = failed.groupBy("_job", (F.col("_place") - F.col("_pos")).alias("_series")).agg(
        F.first("pipeline_name").alias("pipeline_name"),
        F.min(F.struct("start_time", "run_id")).alias("_first"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.array_sort(F.collect_set("error_message")).alias("errors"),
        (F.max("_place") + 1).alias("_place"))
    after = placed.select("_job", "_place", F.col("start_time").alias("recovered_at"))
    return series.join(after, ["_job", "_place"], "left").select(
        "pipeline_name", F.col("_first.run_id").alias("first_run_id"),
        F.col("_first.start_time").alias("started_at"), "failed_runs", "errors", "recovered_at",
        (F.unix_timestamp("recovered_at") - F.unix_timestamp("_first.start_time"))
        .alias("outage_seconds"))


def change_impact(admin: DataFrame, runs: DataFrame, within: int = 86400) -> DataFrame:
    """A job's failure rate in the ``within`` seconds before and after each change to it.

    A run at the very second of the change counts as after it.  Changes without
    runs on both sides are left out.
    """
    time = F.col("event_time")
    out = admin.filter(F.col("action").isin(list(CONFIG_ACTIONS))).select(
        "admin_event_id", "admin_user", "target_service", "event_time",
        (time - F.expr("interval 1 second")).alias("_before"),
        (time + F.make_dt_interval(secs=F.lit(within - 1))).alias("_after"))
    every = runs.select(F.col("pipeline_name").alias("key"), F.col("start_time").alias("time"),
                        "status")
    failed = every.filter(F.col("status") == "failed")
    for side in ("before", "after"):
        out = trailing_counts(out, "target_service", f"_{side}",
                              {f"runs_{side}": every, f"failed_{side}": failed}, within - 1)
    change = (F.col("failed_after") / F.col("runs_after")
              - F.col("failed_before") / F.col("runs_before"))
    return out.filter((F.col("runs_before") > 0) & (F.col("runs_after") > 0)).select(
        "admin_event_id", "admin_user", "target_service", "event_time", "runs_before",
        "failed_before", "runs_after", "failed_after", F.round(change, 6).alias("rate_change"))


def attack_chains(logs: DataFrame, gap: int = 7200, exfiltration_within: int = 7200) -> DataFrame:
    """Episodes of one user's suspicious events that combine several kinds of attack.

    Events less than ``gap`` seconds apart belong together.  ``exfiltration_pairs``
    counts large exports and impossible travel less than ``exfiltration_within``
    seconds apart; such pairs lie in one episode, as ``gap`` is no shorter.
    Every aggregate keeps a bounded state, however long an episode is.
    """
    if gap < exfiltration_within:
        raise ValueError("gap must not be shorter than exfiltration_within")
    kind, near = F.col("event_type"), exfiltration_within - 1
    events = logs.filter(kind.isin(list(ATTACK_STAGES)) & F.col("user_email").isNotNull()).select(
        F.lower(F.trim("user_email")).alias("user_email"), "event_time", "event_type", "region",
        F.when(kind == "large_data_export",
               F.col("event_time") + F.make_dt_interval(secs=F.lit(near))).alias("_until"))
    travel = events.filter(kind == "impossible_travel").select(
        F.col("user_email").alias("key"), F.col("event_time").alias("time"))
    exports = trailing_counts(events.filter(F.col("_until").isNotNull()), "user_email", "_until",
                              {"_pairs": travel}, 2 * near)
    rest = events.filter(F.col("_until").isNull()).withColumn("_pairs", F.lit(0).cast("bigint"))
    firsts = F.array(*[F.struct(F.min(F.when(kind == stage, F.col("event_time"))).alias("at"),
                                F.lit(stage).alias("stage")) for stage in ATTACK_STAGES])
    placed = series_by_gap(exports.unionByName(rest), "user_email", "event_time", gap - 1)
    return (placed.groupBy("user_email", "_series").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("event_count"), firsts.alias("_firsts"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.sum("_pairs").alias("exfiltration_pairs"))
        .withColumn("stages", F.transform(F.array_sort(F.filter("_firsts", lambda s: s["at"].isNotNull())),
                                          lambda s: s["stage"]))
        .filter(F.size("stages") > 1)
        .select("user_email", "started_at", "ended_at", "event_count", "stages", "regions",
                "exfiltration_pairs"))


def shared_token_failures(tokens: DataFrame, runs: DataFrame, within: int = 1800) -> DataFrame:
    """Episodes in which one API token fails in several services, with those services' failed runs.

    A token's failures at most ``within`` seconds apart are one episode.  ``failed_runs``
    counts failed runs of its services from its start to ``within`` seconds after its end.
    """
    failures = tokens.filter(F.col("event_type").isin(list(TOKEN_FAILURES))).select(
        "token_id", "service_name", parse_time_text("event_time").alias("event_time"))
    episodes = (series_by_gap(failures, "token_id", "event_time", within).groupBy("token_id", "_series").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"), F.array_sort(F.collect_set("service_name")).alias("services"))
        .filter(F.size("services") > 1).drop("_series"))
    spans = episodes.select("token_id", "started_at", F.explode("services").alias("_service"),
                            (F.col("ended_at") + F.make_dt_interval(secs=F.lit(within))).alias("_until"))
    failed = runs.filter(F.col("status") == "failed").select("pipeline_name", "start_time")
    counts = interval_join(spans, failed, "started_at", "_until", "start_time", [("_service", "pipeline_name")])
    counts = counts.groupBy("token_id", "started_at").agg(F.count(F.lit(1)).alias("failed_runs"))
    return episodes.join(counts, ["token_id", "started_at"], "left").fillna(0, ["failed_runs"]).select(
        "token_id", "started_at", "ended_at", "failures", "services", "failed_runs")


def outage_impact(outages: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders placed during each outage, by currency, with their customers and value.

    An outage lasts from its first failed run to just before the run that ended it, or
    until ``as_of`` while it is open.  Only orders with a positive, finite amount in an
    accepted currency count.
    """
    tick = F.expr("interval 1 microsecond")
    spans = outages.select("first_run_id", "pipeline_name", "started_at", "recovered_at",
                           (F.coalesce("recovered_at", as_timestamp(as_of)) - tick).alias("_until"))
    valued = orders.filter((F.col("amount") > 0) & (F.col("amount") < float("inf"))
                           & F.col("currency").isin(list(ACCEPTED_CURRENCIES))).select(
        "customer_id", "currency", "amount", "created_at", "is_priority_order")
    return interval_join(spans, valued, "started_at", "_until", "created_at").groupBy(
        "first_run_id", "currency", "pipeline_name", "started_at", "recovered_at").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_priority_order").cast("boolean")).alias("priority_orders"),
        F.count_distinct("customer_id").alias("customers"), F.sum("amount").alias("amount"))


def triage_brute_force(logs: DataFrame, runs: DataFrame, n: int = 10, within: int = 300,
                       after: int = 1800) -> DataFrame:
    """Every brute-force attack: who was attacked, who got in, where else the address appears.

    An address's failures at most ``within`` seconds apart are one series; it is an attack
    if ``n`` of them fall into some span of ``within`` seconds.  Successful logins and
    failed runs count until ``after`` seconds past its end.
    """
    key, user = ["source_ip", "started_at"], F.lower(F.trim("user_email"))
    known = logs.filter(F.col("source_ip").isNotNull())
    failures = known.filter(F.col("event_type").isin("login_failure", "brute_force")).select(
        "source_ip", "event_time", user.alias("_user"))
    # One row per address and second, so that a busy address does not widen the frames.
    seconds = failures.groupBy("source_ip", "event_time").agg(
        F.count(F.lit(1)).alias("_failures"), F.collect_set("_user").alias("_users"))
    recent = trailing_counts(seconds, "source_ip", "event_time", {"_recent": failures.select(
        F.col("source_ip").alias("key"), F.col("event_time").alias("time"))}, within)
    attacks = series_by_gap(recent, "source_ip", "event_time", within).groupBy("source_ip", "_series").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.sum("_failures").alias("failures"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_users")))).alias("targets"),
        F.max("_recent").alias("_most")).filter(F.col("_most") >= n).drop("_series", "_most")
    attacks = materialize(attacks)  # read for logins, regions and runs

    until, tick = F.col("ended_at") + F.make_dt_interval(secs=F.lit(after)), F.expr("interval 1 microsecond")
    logins = known.filter(F.col("event_type") == "login_success").select(
        F.col("source_ip").alias("_ip"), F.col("event_time").alias("_at"), user.alias("_user"))
    spans = attacks.select(*key, (F.col("started_at") + tick).alias("_from"), until.alias("_until"))
    entered = interval_join(spans, logins, "_from", "_until", "_at", [("source_ip", "_ip")]).groupBy(*key).agg(
        F.array_sort(F.collect_set("_user")).alias("compromised"))
    regions = known.join(attacks.select("source_ip").distinct(), "source_ip", "left_semi").groupBy("source_ip").agg(
        F.array_sort(F.collect_set("region")).alias("regions"))

    # Failed runs up to the end, less those before the start.
    ends = attacks.select(*key, F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), (F.col("started_at") - tick).alias("at")),
        F.struct(F.lit(1).alias("sign"), until.alias("at")))).alias("_end")).select(*key, "_end.*")
    failed = runs.filter(F.col("status") == "failed").select(F.col("start_time").alias("time"))
    failed_runs = counts_until(ends, "at", failed, "_runs").groupBy(*key).agg(
        F.sum(F.col("sign") * F.col("_runs")).alias("failed_runs"))

    nobody = F.array().cast("array<string>")
    out = attacks.join(entered, key, "left").join(regions, "source_ip").join(failed_runs, key)
    return out.withColumn("compromised", F.coalesce("compromised", nobody)).select(
        *key, "ended_at", "failures", "targets", "compromised", "regions", "failed_runs",
        F.when(F.size("compromised") > 0, "critical").otherwise("high").alias("severity"))
