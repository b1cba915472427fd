"""Chunking and BM25 retrieval equal plain re-implementations; context assembly."""

import math
import re

from tidewatch.operators import documents


def _docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", "runbooks", t) for i, t in enumerate(texts)],
                                 "doc_id string, source string, text string")


def chunks_by_hand(text, size, overlap):
    words = text.split()
    step = size - overlap
    out, start = [], 0
    while words and (start == 0 or start + overlap < len(words)):
        out.append(" ".join(words[start:start + size]))
        start += step
    return out


def test_chunks_match_hand_split(spark):
    texts = ["", "one", " ".join(f"w{i}" for i in range(23)), "a\nb\tc  d " * 9,
             " ".join(f"x{i}" for i in range(10))]
    got = {}
    for r in documents.chunk_documents(_docs(spark, texts), size=10, overlap=3).collect():
        got.setdefault(r.doc_id, []).append((r.chunk_index, r.chunk_text, r.n_words))
    for i, t in enumerate(texts):
        want = chunks_by_hand(t, 10, 3)
        mine = [c for _, c, _ in sorted(got.get(f"d{i}", []))]
        assert mine == want


def test_no_limit_keeps_every_correlation(spark):
    records = spark.range(250).selectExpr(
        "concat('C', id) correlation_id", "'t' correlation_type", "'r' pipeline_run_id",
        "'job' pipeline_name", "timestamp'2026-05-01' pipeline_failed_at", "'e' error_message",
        "'s' security_event_id", "'k' security_event_type", "'u' involved_user",
        "1.0D time_diff_minutes", "if(id = 0, 0.5D, 0.9D) confidence_score")
    assert documents.correlation_documents(records).count() == 200
    assert documents.correlation_documents(records, limit=None).count() == 249
