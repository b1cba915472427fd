"""Conversation repair against a search through all edits, on conversations made up for the test."""

import random

import brute
from tidewatch.llm import conversations
from tidewatch.llm.queries import conversation_repairs

COLUMNS = "conv_id long, turn long, role string, text string, audit int"
NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def made_up():
    draw = random.Random(11)
    found = {}
    for i in range(150):
        roles = draw.choices(["user", "assistant", "system", "tool", None, ""], [9, 9, 3, 1, 1, 1], k=draw.randint(1, 5))
        if i % 3 == 0:
            roles = ["system", "user", "assistant", "user", "assistant"][i % 2:draw.randint(2, 5)]
        texts = draw.choices(["Yes.", "No! \n", "cut off", "", None, " \t", "a:b?", "Why?\u0085"], [5, 5, 3, 1, 1, 1, 4, 1], k=len(roles))
        turns = [draw.choice([None, k, k, k, k + 2]) for k in range(len(roles))]
        found[i] = list(zip(turns, roles, texts))
    return found


def test_repairs_are_the_cheapest(spark):
    talks = made_up()
    rows = [(i, *row, 1) for i, own in talks.items() for row in own] + [(None, 0, "user", "Hm?", 1)] * 2
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = {r.conv_id: tuple(r[name] for name in NAMES) for r in conversation_repairs(turns).collect()}
    talks[None] = [(0, "user", "Hm?")] * 2
    assert found == {i: brute.repaired(own) for i, own in talks.items()}
    assert conversation_repairs(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (2, 0, "user", ""),
            (3, 0, "system", "Be kind."), (3, 1, "user", "Why?"), (3, 2, "tool", "Because.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = conversations.repair_plans(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {1: (7, "IKKDI"), 2: (3, "D"), 3: (2, "KKR")}
    found = sorted(conversations.repaired(turns, plans).collect())
    assert [tuple(r) for r in found] == [
        (1, 1, "user", ""), (1, 2, "assistant", "Hello."), (1, 3, "user", "Hi!"), (1, 4, "assistant", ""),
        (3, 1, "system", "Be kind."), (3, 2, "user", "Why?"), (3, 3, "assistant", "Because.")]


def test_a_very_long_conversation(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                      "concat(id, if(id = 7, '', '.')) text")
    row = conversation_repairs(turns).first()
    assert (row.cost, row.audit, row.illegal) == (1, "K" * n, 0)
    assert row.repaired_sha256 == brute.sha("\n".join(
        f"{'assistant' if i % 2 else 'user'}:{i}{'' if i == 7 else '.'}" for i in range(n)))
