"""Incident cases: failures, changes, token events and security events that hang together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.combine import union_all
from tidewatch.session import materialize

CASE_KINDS = {"run": "runs", "admin": "admin_events", "token": "token_events", "security": "security_events"}


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the ``a``-``b`` links; a group is named by its least node.

    Two steps alternate until no link changes: each node ties its larger neighbours to
    the least node it knows, then itself and its smaller neighbours.  Both keep groups
    together, and long chains shrink quickly.  A node's least neighbour is an aggregate
    that is joined back, so a node with most of the links is no single task.
    """
    edges = links.filter("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("_least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        larger = materialize(larger.distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        edges = materialize(smaller.unionByName(least.select("a", F.col("_least").alias("b")))
                            .filter("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
    alone = links.filter("a = b").select("a").union(edges.select("b")).distinct().toDF("node")
    return named.unionByName(alone.join(named, "node", "left_anti").withColumn("group", F.col("node")))


def _event(kind: str, event_id: str):
    return F.concat(F.lit(f"{kind}:"), event_id)


def case_links(changes: DataFrame, tokens: DataFrame, movements: DataFrame) -> DataFrame:
    """The pairs of three correlation rules as links between events named ``kind:id``.

    ``changes`` are correlation rows of failed runs and configuration changes, ``tokens``
    pairs of failed runs and token events, ``movements`` pairs of an escalation (``e_*``)
    and a token rotation (``t_*``).
    """
    none = F.lit(None).cast("string")

    def links(df, a, b, a_at, b_at, job=none, user=none, token=none):
        return df.select(a.alias("a"), b.alias("b"), F.col(a_at).alias("a_at"), F.col(b_at).alias("b_at"),
                         job.alias("job"), user.alias("user"), token.alias("token"))

    return union_all([
        links(changes, _event("run", "pipeline_run_id"), _event("admin", "security_event_id"),
              "pipeline_failed_at", "security_event_at", job=F.col("pipeline_name"), user=F.col("involved_user")),
        links(tokens, _event("run", "run_id"), _event("token", "token_event_id"), "failed_at", "token_event_at",
              job=F.col("pipeline_name"), token=F.col("token_id")),
        links(movements, _event("security", "e_id"), _event("security", "t_id"), "e_time", "t_time",
              user=F.col("e_user"))]).distinct()


def case_events(links: DataFrame) -> DataFrame:
    """Each linked event's kind, id and case."""
    name = F.col("node")
    return connected_groups(links).select(
        F.substring_index(name, ":", 1).alias("event_kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("event_id"), F.col("group").alias("case_id"))


def incident_cases(links: DataFrame, events: DataFrame) -> DataFrame:
    """One row per case: its time span, events by kind, jobs, users and tokens."""
    counts = events.groupBy("case_id").agg(
        *[F.count_if(F.col("event_kind") == kind).alias(name) for kind, name in CASE_KINDS.items()])
    member = events.select(F.concat("event_kind", F.lit(":"), "event_id").alias("a"), "case_id")
    names = {"jobs": "job", "users": "user", "tokens": "token"}
    spans = links.join(member, "a").groupBy("case_id").agg(
        F.min(F.least("a_at", "b_at")).alias("started_at"), F.max(F.greatest("a_at", "b_at")).alias("ended_at"),
        *[F.array_sort(F.collect_set(column)).alias(name) for name, column in names.items()])
    return counts.join(spans, "case_id").select(
        "case_id", "started_at", "ended_at", *CASE_KINDS.values(), *names)
