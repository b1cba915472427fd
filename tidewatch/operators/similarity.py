"""The nearest vectors of each question by cosine similarity, exactly.

Every question has to meet every chunk once.  The pairs are dealt out over a grid of
tasks (:mod:`tidewatch.operators.grid`), each works them off in matrix products, and only
the best ``k`` chunks per question are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.grid import DECIMALS, Search, best_per_question, search_cells

#: Scores of one matrix product.
SCORES = 4_000_000


def usable(vector: str) -> Column:
    """Whether a vector has a direction: it has numbers, all finite, and not all 0."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The row numbers and unit vectors of each size."""
    lists = column.combine_chunks()
    ends, flat = np.asarray(lists.offsets) - lists.offsets[0].as_py(), lists.flatten().to_numpy()
    found, sizes = {}, np.diff(ends)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = flat[ends[rows][:, None] + np.arange(size)].astype("f8")
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no square overflows or vanishes
        found[int(size)] = rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return found


def _nearest(k: int) -> Search:
    def search(asked: pa.Table, held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [(np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0))]
        if not len(asked) or not len(held):
            return found[0]
        chunks = _unit(held["embedding"])
        for size, (rows, vectors) in _unit(asked["embedding"]).items():
            if size not in chunks:
                continue
            own, others = chunks[size]
            step = max(SCORES // len(own), 1)
            for at in range(0, len(rows), step):
                scores = vectors[at:at + step] @ others.T
                # The k-th best of some chunks is a score that k of all chunks reach.
                some = scores[:, ::16] if len(own) >= 16 * k else scores
                bar = np.partition(some, -k, axis=1)[:, -k, None] if len(own) >= k else -2.0
                q, c = np.nonzero(scores >= bar - 2 * 10.0 ** -DECIMALS)
                near = np.round(scores[q, c], DECIMALS) + 0.0
                best = best_per_question(q, own[c], near, k)
                found.append((rows[at + q[best]], own[c[best]], near[best]))
        return tuple(np.concatenate(part) for part in zip(*found))

    return search


def cosine_top_k(questions: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """(question_id, rank, chunk_id, score): the ``k`` chunks nearest to each question.

    ``questions`` has question_id and embedding, ``chunks`` chunk_id and embedding.
    Scores are rounded to six decimals; of equal ones the lower chunk_id comes first.
    Unusable vectors are left out, and vectors of different sizes do not compare.
    """
    found = search_cells(questions.filter(usable("embedding")).select("question_id", "embedding"),
                         chunks.filter(usable("embedding")).select("chunk_id", "embedding"), ["chunk_id"], _nearest(k))
    order = Window.partitionBy("question_id").orderBy(F.col("score").desc(), "chunk_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("question_id", "rank", "chunk_id", "score"))
