"""Byte-level BPE encoding of whole texts in overlapping chunks, and decoding.

A long text is cut into chunks that overlap, and each is split into pre-tokens
from its own start, which may lie within one.  Splitting depends only on what
follows, so from the first boundary that a chunk shares with the one before it
both go on alike, and the chunks are stitched there.  Chunks are separate rows,
so one very long document is split by many tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tidewatch.llm.caches import WordCache
from tidewatch.llm.shared import in_small_batches, saved, unused

#: Contractions, letters, digits or other characters with a space before, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A match that ends this many characters before a chunk's end is the same without the end.
LOOKAHEAD = 3

_split = regex.compile(PATTERN)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[WordCache, list[bytes]]:
    """Cached ids of pre-tokens, as bytes, and the bytes of every id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    cache = WordCache(lambda found: (np.array(encoding.encode_ordinary(p), "<i4").tobytes() for p in found), 32 << 20)
    return cache, tokens


def encoder(ranks: str) -> Callable[[Column], Column]:
    """A column function: the ids of texts, without special tokens.

    ``ranks`` is the path of a rank file: a base64 token and its rank on each line.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        cache, _ = _vocabulary(ranks)
        parts = []
        for text in texts:
            pieces = _split.findall(text.as_py() or "")
            parts.append(b"".join(map(cache.of(pieces).__getitem__, pieces)))
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))

    return encode


def id_lists(ids: pa.Array) -> Iterator[list[int]]:
    """Each row's ids as a list, which is empty for a null.

    They go through NumPy, since ``as_py`` makes an Arrow object for every single id.
    """
    return (i.values.to_numpy().tolist() if i.is_valid else [] for i in ids)


def decode(ids: list[int], ranks: str) -> bytes:
    """The bytes that ``ids`` stand for, which need not be valid UTF-8."""
    return b"".join(map(_vocabulary(ranks)[1].__getitem__, ids))


def decoder(ranks: str) -> Callable[[Column], Column]:
    """A column function: the bytes of each array of ids."""
    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([decode(own, ranks) for own in id_lists(ids)], pa.binary())

    return decoded


@F.arrow_udf(StructType([StructField(part, ArrayType(IntegerType())) for part in ("head", "tail")]))
def _boundaries(texts: pa.Array, chunk: pa.Array, overlap: pa.Array) -> pa.Array:
    """Pre-token boundaries in a chunk's first ``overlap`` characters, which it shares with
    the chunk before, and in those after ``chunk`` characters, shared with the next."""
    found = []
    for text, size, shared in zip(texts.to_pylist(), chunk.to_pylist(), overlap.to_pylist()):
        head, tail = [0], []
        for match in _split.finditer(text):
            end = match.end()
            if end + LOOKAHEAD > len(text):
                break
            if end < shared:
                head.append(end)
            if end >= size:
                tail.append(end - size)
        found.append({"head": head, "tail": tail})
    return pa.array(found, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))


def encode_texts(docs: DataFrame, ranks: str, ids: str = "ids", chunk: int = 1 << 16,
                 overlap: int = 1 << 11) -> DataFrame:
    """``docs`` with the token ids of each whole text in the new column ``ids``.

    A null or empty text has no ids; repeated rows are each encoded.  Texts over
    ``chunk`` characters are encoded in chunks that share ``overlap`` characters
    with the next.  Where one pre-token fills a whole overlap the chunks cannot be
    stitched, and that document is encoded in one piece.
    """
    row, at, piece, start, end = (unused(docs, n) for n in ("row", "at", "piece", "start", "end"))
    encode = encoder(ranks)
    short = F.coalesce(F.length("text"), F.lit(0)) <= chunk
    whole = in_small_batches(docs).where(short).withColumn(ids, encode(F.col("text")))

    long = saved(docs.where(~short).withColumn(row, F.monotonically_increasing_id()), "long-texts")
    # The last chunk is the first that reaches the end, so it is longer than the overlap.
    last = F.expr(f"int(greatest(length(text) - {overlap} - 1, 0) div {chunk})")
    chunks = (long.select(row, "text", F.explode(F.sequence(F.lit(0), last)).alias(at))
              .select(row, at, F.substring("text", F.col(at) * chunk + 1, F.lit(chunk + overlap)).alias(piece))
              .repartition(row, at))
    in_order = Window.partitionBy(row).orderBy(at)
    found = chunks.select(row, at, F.length(piece).alias(end), _boundaries(piece, F.lit(chunk), F.lit(overlap)).alias(piece))
    shared = F.array_min(F.array_intersect(f"{piece}.head", F.lag(f"{piece}.tail").over(in_order)))
    stitched = saved(
        found.withColumn(start, F.when(F.col(at) == 0, 0).otherwise(shared))
        .select(row, at, start, F.coalesce(F.lead(start).over(in_order) + chunk, F.least(end, F.lit(chunk + overlap))).alias(end)),
        "stitches")
    loose = stitched.where(F.col(start).isNull()).select(row).distinct()
    pieces = (chunks.join(stitched.join(loose, row, "left_anti"), [row, at])
              .select(row, at, encode(F.substring(piece, F.col(start) + 1, F.col(end) - F.col(start))).alias(ids)))
    joined = pieces.groupBy(row).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(at, ids))), lambda p: p[ids])).alias(ids))
    return (whole.unionByName(long.join(joined, row).drop(row))
            .unionByName(long.join(loose, row, "left_semi").withColumn(ids, encode(F.col("text"))).drop(row)))
