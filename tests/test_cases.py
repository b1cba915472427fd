"""Incident cases: connected groups of linked events and what each case reports."""

import datetime as dt
import random

from tidewatch.operators import cases


def brute_groups(links):
    """Merge the sets that each link touches until none overlap."""
    groups = []
    for a, b in links:
        touched = [g for g in groups if a in g or b in g]
        groups = [g for g in groups if g not in touched] + [set().union({a, b}, *touched)]
    return {node: min(g) for g in groups for node in g}


def groups(spark, links):
    return [tuple(r) for r in cases.connected_groups(spark.createDataFrame(links, "a string, b string")).collect()]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    hub = [("m", f"h{i}") for i in range(40)]
    loose = [(f"x{rng.randrange(60)}", f"x{rng.randrange(60)}") for _ in range(35)]
    links = chain + hub + loose + hub[:5] + [("é", "z"), ("alone", "alone")]
    rng.shuffle(links)
    found = groups(spark, links)
    assert len(found) == len(dict(found))
    assert dict(found) == brute_groups(links)


def test_groups_without_links_or_with_null_ends(spark):
    assert groups(spark, []) == []
    assert sorted(groups(spark, [("a", None), (None, None), ("c", "b")])) == [("b", "b"), ("c", "b")]


def test_case_spans_its_linked_events(spark):
    t = lambda minute: dt.datetime(2026, 5, 1, 10, minute)
    changes = spark.createDataFrame(
        [("r1", "a:1", t(30), t(5), "job", "ann"), ("r1", "a:1", t(30), t(5), "job", "ann"),
         ("r9", "a9", t(50), t(40), None, None)],
        "pipeline_run_id string, security_event_id string, pipeline_failed_at timestamp, "
        "security_event_at timestamp, pipeline_name string, involved_user string")
    tokens = spark.createDataFrame(
        [("r1", "k1", t(30), t(10), "job", "tok1"), ("r2", "k1", t(35), t(10), "other", "tok1")],
        "run_id string, token_event_id string, failed_at timestamp, token_event_at timestamp, "
        "pipeline_name string, token_id string")
    movements = spark.createDataFrame([("s1", "s2", t(1), t(2), "bob")],
                                      "e_id string, t_id string, e_time timestamp, t_time timestamp, e_user string")
    links = cases.case_links(changes, tokens, movements)
    events = cases.case_events(links)
    assert {tuple(r) for r in events.filter("case_id = 'admin:a:1'").collect()} == {
        (kind, name, "admin:a:1") for kind, name in (("admin", "a:1"), ("run", "r1"), ("run", "r2"), ("token", "k1"))}
    found = {r.case_id: tuple(r)[1:] for r in cases.incident_cases(links, events).collect()}
    assert found == {
        "admin:a:1": (t(5), t(35), 2, 1, 1, 0, ["job", "other"], ["ann"], ["tok1"]),
        "admin:a9": (t(40), t(50), 1, 1, 0, 0, [], [], []),
        "security:s1": (t(1), t(2), 0, 0, 0, 2, [], ["bob"], [])}
