"""Vector and text retrieval against plain scoring of every pair."""

import math
import random
import re
from collections import Counter

import numpy as np
from tidewatch.operators.similarity import cosine_top_k


def test_cosine_top_k(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 4)).astype("f4")
    vectors = {i: (base[i % 60] * (1 + i % 7)).tolist() for i in range(300)}  # each direction five times
    vectors |= {300: None, 301: [], 302: [0.0] * 4, 303: [1.0, float("nan"), 0.0, 0.0], 304: [1.0, None, 0.0, 0.0],
                305: [1.0, float("inf"), 0.0, 0.0], 306: [1.0, 2.0], 307: [1e-30, 0.0, 0.0, 0.0], 308: [3e38, 3e38, 3e38, 3e38]}
    asked = {i: draw.normal(size=4).tolist() for i in range(20)} | {20: [2.0, 4.0], 21: None, 22: [0.0] * 4, 23: [1e30, 0.0, 0.0, 0.0]}

    def good(v):
        return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    want = set()
    for q, a in asked.items():
        scores = []
        for c, b in vectors.items():
            if good(a) and good(b) and len(a) == len(b):
                x, y = (np.array(np.array(v, "f4"), "f8") for v in (a, b))
                scores.append((-round(float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)), 6), c))
        want |= {(q, rank, c, -s) for rank, (s, c) in enumerate(sorted(scores)[:5], 1)}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, embedding array<float>").repartition(3)
    found = cosine_top_k(frame(asked, "question_id"), frame(vectors, "chunk_id")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert cosine_top_k(frame(asked, "question_id"), frame(vectors, "chunk_id").limit(0)).count() == 0


def bm25(questions, chunks, k):
    terms = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    held = {key: Counter(terms(text)) for key, text in chunks.items()}
    mean, often = sum(c.total() for c in held.values()) / len(held), Counter(t for c in held.values() for t in c)
    found = {}
    for q, text in questions.items():
        scores = []
        for key, own in held.items():
            score = sum(math.log(1 + (len(held) - often[t] + 0.5) / (often[t] + 0.5)) * own[t] * 2.2
                        / (own[t] + 1.2 * (0.25 + 0.75 * own.total() / mean)) for t in set(terms(text)) if t in own)
            if score > 0:
                scores.append((-round(score, 6), key))
        found |= {(q, rank): (*key, -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)}
    return found


def most_rows(df):
    """The most rows that a step of the plan made while ``df`` was collected."""
    df.collect()
    waiting, most = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        name = node.nodeName()
        inner = node.executedPlan() if name.startswith("Adaptive") else node.plan() if "QueryStage" in name else None
        found = node.metrics().get("numOutputRows")
        most = max(most, found.get().value() if found.isDefined() else 0)
        waiting += [inner] if inner else [node.children().apply(i) for i in range(node.children().size())]
    return most
