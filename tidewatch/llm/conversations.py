"""Repairing the structure of conversations at least cost.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  Edits bring one there: *keep* a turn (free),
*rerole* it to user or assistant (2), *delete* it (3) or *insert* an empty user or
assistant turn (2).  Blank and repeated turns must be deleted; a truncated turn that
stays costs 1 more.

What is best to do with the rest of a conversation depends only on the roles and
faults of the turns to come, written as one character each, and on the state of the
grammar.  So the distinct signatures of all conversations, sorted by their ends, form
an automaton that shares every common ending, and its nodes are solved from the end:
once for each ending and state, however many conversations have it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.shared import in_small_batches, saved

SPACES = " \t\n\v\f\r"
#: States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads, by its role's initial.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Where an inserted or reroled turn leads: only one role fits each state.
PUT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: For each state: the cost to the end, the first edit and the state after it.
Node = list[tuple[float, str, int]]


def _with_inserts(best: Node) -> Node:
    """``best`` where a turn may be inserted first.  Of equal costs the least initial wins."""
    for _ in best:
        for state, to in enumerate(PUT):
            best[state] = min(best[state], (2 + best[to][0], "I", to))
    return best


def end_node() -> Node:
    return _with_inserts([(0 if state in (START, ASSISTANT) else math.inf, "", state) for state in range(4)])


def node_before(turn: str, after: Node) -> Node:
    """The node for ``turn``, a character of a signature, followed by the node ``after``."""
    best = []
    for state in range(4):
        edits = [(3 + after[state][0], "D", state)]
        if turn != "x":
            cut = int(turn.isupper())
            edits.append((2 + cut + after[PUT[state]][0], "R", PUT[state]))
            if (to := KEPT.get(turn.lower(), {}).get(state)) is not None:
                edits.append((cut + after[to][0], "K", to))
        best.append(min(edits))
    return _with_inserts(best)


def _audit(nodes: list[Node]) -> str:
    """The best edits from the last of ``nodes`` to the first, the end."""
    edits, at, state = [], len(nodes) - 1, START
    while (step := nodes[at][state])[1]:
        edits.append(step[1])
        at, state = at - (step[1] != "I"), step[2]
    return "".join(edits)


def solved(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of each distinct ``signature``: the cheapest edits' initials."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ending = [end_node()], ""
        for batch in batches:
            own, found = batch.column(0).to_pylist(), []
            for signature in own:
                back = signature[::-1]
                shared = len(commonprefix([ending, back]))
                del nodes[shared + 1:]
                for turn in back[shared:]:
                    nodes.append(node_before(turn, nodes[-1]))
                ending = back
                found.append((int(nodes[-1][START][0]), _audit(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([c for c, _ in found], pa.int64()),
                                              pa.array([a for _, a in found], pa.string())], ["signature", "cost", "audit"])

    back = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(back).sortWithinPartitions(back)
            .mapInArrow(solve, "signature string, cost long, audit string"))


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])


def examined(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, signature) of each conversation.

    ``gaps`` counts turn numbers missing between the least and the greatest;
    ``illegal`` counts neighbours whose roles cannot follow each other.  A signature
    has x for a turn to delete, else the role's initial (o for others), in upper
    case if the turn is truncated.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    text, before = F.rtrim("text", F.lit(SPACES)), F.lag("turn").over(in_order)
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    fault = (F.when(text == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    turns = (_turns(conversations)
             .select("conv_id", "turn", fault.alias("fault"), sign.alias("sign"), pair.alias("pair"),
                     F.row_number().over(in_order).alias("at"),
                     (F.col("turn").isNotNull() & ~before.eqNullSafe(F.col("turn"))).alias("new_turn"))
             .withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                         .when(F.col("fault") == "truncated", F.upper("sign")).otherwise(F.col("sign"))))
    signs = F.array_sort(F.collect_list(F.struct("at", "sign")))
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(signs["sign"], "").alias("signature"))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """How to repair each conversation: :func:`examined` with cost and audit, written to shared storage.

    ``conversations`` has conv_id, turn, role and text, and a row for each turn.  Turns
    go by number, nulls first, then by role and text.  A null text is blank, a null
    role is none of the three; rows with a null ``conv_id`` are one conversation.
    """
    found = saved(examined(conversations), "conversations")
    return saved(found.join(solved(found), "signature").drop("signature"), "plans")


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation after its plan's edits.

    The turns of a conversation come one after another in one partition, so long
    conversations pass through without being held.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, edits, at, state, place = ("conv_id", "place", "role", "text"), "", 0, START, 0
        for batch in batches:
            kinds = pa.schema(zip(names, (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string())))
            out = []
            for conversation, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is not None:
                    edits, at, state, place = audit, 0, START, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        state = KEPT[role[0]][state] if edit == "K" else PUT[state]
                        place += 1
                        out.append((conversation, place, role if edit == "K" else NAMES[state], text))
                while edits[at:at + 1] == "I":
                    at, state, place = at + 1, PUT[state], place + 1
                    out.append((conversation, place, NAMES[state], ""))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], kinds)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = in_small_batches(_turns(conversations)).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    plan_first = F.col("audit").isNull()
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", plan_first, "turn", "role", "text")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(repair, f"conv_id {kind}, place long, role string, text string"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of each conversation in :func:`repaired` turns."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, current = None, None
        for batch in batches:
            done = []
            for conversation, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if current:
                        done.append((own, current.hexdigest()))
                    own, current = conversation, sha256()
                current.update(f"{'' if place == 1 else '\n'}{role}:{text}".encode())
            yield finished(done, batch)
        if current:
            yield finished([(own, current.hexdigest())], batch)

    def finished(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], like.column(0).type),
                                           pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(digest, f"conv_id {kind}, sha256 string")
