"""Drawing documents that resemble a target corpus, by importance resampling.

Words and short runs of words are hashed into a fixed number of buckets.  A bucket
gains what it is more common in the target texts than in the documents, and the
mean gain of a document's features is its weight: how much more likely its text is
in the target than in the corpus.  Adding Gumbel noise to weights and taking the
highest sums draws without replacement, in proportion to likeness.

Both passes over the texts keep one array of buckets in a task and nothing else, so
only bucket counts and gains travel.  The lowest score that is drawn is found by
``quickselect`` without sorting the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewatch.llm.quickselect import kth_key, numbered
from tidewatch.llm.shared import in_small_batches, saved, utf8
from tidewatch.llm.words import overlapping_runs

#: ASCII letters in lower case and digits; all else in ASCII separates words.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

_FLIP = np.uint32(0xFFFFFFFF)
_AFTER = np.array([crc32(bytes([c]), 0xFFFFFFFF) for c in range(256)], np.uint32) ^ _FLIP


def _spaced(sums: np.ndarray) -> np.ndarray:
    """The checksums of the same bytes with a space after them."""
    inner = sums ^ _FLIP
    return _AFTER[(inner ^ np.uint32(32)) & np.uint32(255)] ^ (inner >> np.uint32(8)) ^ _FLIP


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of every run of 1 to ``longest`` consecutive words, array by array;
    the first of each ``longest`` arrays is that of single words."""
    for start, words in overlapping_runs(text.translate(PLAIN), longest - 1):
        sums = np.fromiter(map(crc32, words), np.uint32, len(words))
        for longer in range(longest):
            if longer:
                words = words[1:]
                sums = np.fromiter(map(crc32, words, _spaced(sums[:-1]).tolist()), np.uint32, len(words))
            known = longest - 1 - longer if start else 0  # these end in words of the run before
            yield sums[known:] % np.uint32(buckets)


def bucket_counts(texts: DataFrame, longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(text.as_py(), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    sums = in_small_batches(texts).select(utf8()).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # a row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target,
    each count raised by one, as whole numbers."""
    all_corpus, all_target = (int(counts.sum()) + len(counts) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(gains: np.ndarray, longest: int):
    """A column function: words, features and weight of binary texts."""
    names = "n_words", "n_features", "weight"

    @F.arrow_udf(StructType([StructField(name, LongType()) for name in names]))
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts):
            for i, found in enumerate(feature_buckets(text.as_py(), longest, len(gains))):
                row += (0 if i % longest else len(found), len(found), gains[found].sum())
        rows[:, 2] //= np.maximum(rows[:, 1], 1)
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(names))

    return weigh


def gumbel(seed: int, name: str = "doc_id") -> Column:
    """A thousand times Gumbel noise as a whole number, the same for equal names."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(name).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(draw)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn: those
    with the highest scores, a smaller ``doc_id`` first.  Their ``rank`` counts from
    1; that of all others is null.  ``target`` has a column text.  Null and empty
    texts have no features and weight 0.  A null ``doc_id`` is the smallest, and
    repeated rows are documents of their own with equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    found = in_small_batches(docs).select("doc_id", _weighed(gains, longest)(utf8()).alias("f"))
    scored = saved(found.select("doc_id", "f.*", (F.col("f.weight") + gumbel(seed)).alias("score")), "scores")

    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    key = F.struct((-F.col("score")).alias("low"), F.col("doc_id").alias("id"))
    last = kth_key(scored.where(able).select(key.alias("key")), drawn)
    taken = able & (key <= last) if last is not None else F.lit(False)
    winners = numbered(scored.where(taken), [F.col("score").desc(), F.col("doc_id").asc_nulls_first()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))  # repeated rows may share the last key
    return (winners.withColumn("rank", rank).unionByName(scored.where(~taken).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` :func:`resample` draws, unchanged."""
    drawn = resample(docs, target, **how).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")
