"""Passages that already occur earlier in the corpus, by relative Lempel-Ziv parsing.

A document is parsed into factors, each the longest run of words that an indexed
reference holds; factors of at least ``window`` words are duplicate spans.  The
reference is the whole corpus up to the word in question.  It is indexed in
blocks, and a document meets exactly the blocks that can hold a match:

* every window of ``window`` words has an anchor, the smallest hash among the
  shorter word sequences within it, so equal windows have equal anchors;
* the anchor picks the block, and consecutive windows mostly share it, so a
  document reaches a block as a few runs of consecutive window hashes;
* a block orders its windows by first appearance and parses each run greedily:
  a factor goes on while the next window also appeared earlier.  Windows are equal
  if all 64 bits of their hashes are.

A factor ends where a run ends, although the passage may go on in another block.
Every window lies in one run, so the windows across such a boundary are checked
too, and overlapping spans are merged when the document puts them together.

Before the shuffle each task parses its own batch the same way.  What it finds is
decided at once, so a passage that a third of all documents share reaches its
block once for each batch and not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.shared import in_small_batches, unused, utf8
from tidewatch.llm.words import overlapping_runs

#: An odd multiplier: powers of it have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Words that a task parses at once.
BATCH = 1 << 19


def _mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n + 1, BASE, np.uint64)
    down = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive items of ``hashes``."""
    up, down = _powers(len(hashes))
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[:-1], dtype=np.uint64))
    return _mixed((sums[length:] - sums[:-length]) * down[:len(sums) - length])


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive items."""
    span = 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    return np.minimum(hashes[:len(hashes) - width + span], hashes[width - span:]) if width > span else hashes


def _known(docs: np.ndarray, doc: np.ndarray, start: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether each window also appeared earlier among these.

    ``doc`` gives each window's row in ``docs``; documents come in order of id and
    tag, and windows of one document in order of ``start``.
    """
    order = np.lexsort((docs["tag"], docs["id"]))
    rank = np.empty(len(docs), np.int64)
    rank[order] = np.cumsum(np.append(False, docs[order][1:] != docs[order][:-1]))
    order = np.argsort(key)
    place = ((rank[doc] << 32) + start)[order]
    first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    earliest = np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, len(order))))
    found = np.empty(len(order), bool)
    found[order] = place > earliest
    return found


def _breaks(*columns: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where runs begin: one of ``columns`` changes or ``start`` does not go on by one."""
    new = start[1:] != start[:-1] + 1
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.flatnonzero(np.append(True, new))


def _factors(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy factors of the known windows, in reading order: each one's document,
    and its first word and number of words packed into one integer."""
    at = _breaks(doc, start=start)
    words = np.diff(np.append(at, len(doc))) + window - 1
    return doc[at], (start[at] << 32) + words


#: A document, whose tag tells apart rows with equal ids, and a run of windows.
DOC = np.dtype([("id", "<i8"), ("tag", "<u4")])
#: What a task sends to a block: a task's own factors have spans in ``start`` and no hashes.
SENT = "block int, ids binary, tags binary, doc binary, start binary, windows binary, hashes binary"
SENT_SCHEMA = pa.schema([(name, pa.int32() if kind == "int" else pa.binary())
                         for name, kind in (column.split() for column in SENT.split(","))])


def _send(pieces: list, window: int, anchor_words: int, blocks: int) -> Iterator[dict]:
    """Parse a batch against itself, and send the rest of its windows to their blocks."""
    pieces.sort(key=lambda p: p[:3])
    docs = np.array([p[:2] for p in pieces], DOC)
    first = np.array([p[2] for p in pieces], np.int64)
    sizes = np.array([len(p[3]) for p in pieces])
    words = np.concatenate([p[3] for p in pieces])
    owner = np.repeat(np.arange(len(docs), dtype=np.int64), sizes)
    at = np.flatnonzero(owner[:len(owner) - window + 1] == owner[window - 1:])
    doc, start = owner[at], at - (np.cumsum(sizes) - sizes - first)[owner[at]]
    anchor = _lowest(_sequences(words, anchor_words), window - anchor_words + 1)[at]
    hashes = _sequences(words, window)[at]

    known = _known(docs, doc, start, hashes)
    if known.any():
        found, spans = _factors(doc[known], start[known], window)
        yield {"block": int(found[0]) % blocks, "ids": docs["id"][found], "tags": docs["tag"][found],
               "start": spans}
    block = (anchor % np.uint64(blocks)).astype(np.int64)
    order = np.flatnonzero(~known)
    order = order[np.argsort(block[order], kind="stable")]
    block, doc, start, anchor, hashes = block[order], doc[order], start[order], anchor[order], hashes[order]
    edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
    for a, b in zip(edges, edges[1:]):
        runs = _breaks(doc[a:b], anchor[a:b], start=start[a:b])
        own, index = np.unique(doc[a:b][runs], return_inverse=True)
        yield {"block": int(block[a]), "ids": np.diff(docs["id"][own], prepend=0),
               "tags": docs["tag"][own], "doc": index.astype("<u2"),
               "start": start[a:b][runs].astype("<u4"),
               "windows": np.diff(np.append(runs, b - a)).astype("<u4"),
               "hashes": hashes[a:b]}


def _parse_block(rows: list[dict], window: int) -> Iterator[pa.RecordBatch]:
    """Factors of every run that was sent to one block."""
    def packed(ids: np.ndarray, tags: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(tags.astype(np.int64)), pa.array(spans)], ["id", "tag", "span"])

    read, docs, parts, seen = np.frombuffer, [], [], 0
    for row in rows:
        if row["hashes"] is None:
            yield packed(read(row["ids"], "<i8"), read(row["tags"], "<u4"), read(row["start"], "<i8"))
            continue
        own = np.empty(len(row["tags"]) // 4, DOC)
        own["id"], own["tag"] = np.cumsum(read(row["ids"], "<i8")), read(row["tags"], "<u4")
        windows = read(row["windows"], "<u4").astype(np.int64)
        before = np.cumsum(windows) - windows
        hashes = read(row["hashes"], "<u8")
        parts.append((np.repeat(read(row["doc"], "<u2").astype(np.int64) + seen, windows),
                      np.repeat(read(row["start"], "<u4") - before, windows) + np.arange(len(hashes)),
                      hashes))
        docs.append(own)
        seen += len(own)
    if parts:
        docs, (doc, start, key) = np.concatenate(docs), map(np.concatenate, zip(*parts))
        known = _known(docs, doc, start, key)
        if known.any():
            found, spans = _factors(doc[known], start[known], window)
            yield packed(docs["id"][found], docs["tag"][found], spans)


def repeated_spans(docs: DataFrame, window: int = 20, anchor_words: int = 10) -> DataFrame:
    """(id, tag, span): stretches whose every window appeared earlier.

    ``docs`` has id and tag, which order the documents and are not null, and text
    as bytes.  A span's upper 32 bits are its first word, the lower its length.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0

        def sent() -> pa.RecordBatch:
            rows = [{k: v if k == "block" else v.tobytes() for k, v in row.items()}
                    for row in _send(pieces, window, anchor_words, blocks)]
            return pa.RecordBatch.from_pylist(rows, SENT_SCHEMA)

        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                for first, words in overlapping_runs(batch.column(2)[i].as_py(), window - 1):
                    if len(words) >= window:
                        pieces.append((*name, first, np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))))
                        held += len(words)
                    if held >= BATCH:
                        yield sent()
                        pieces, held = [], 0
        if pieces:
            yield sent()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, key=lambda row: row["block"]):
            yield from _parse_block(list(block), window)

    return (docs.select("id", "tag", "text").mapInArrow(send, SENT)
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(parse, "id long, tag long, span long"))


def cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the words in ``spans``, its number of words, and of those cut.

    A word goes with the white space after it; all else stays as it is.
    """
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~space & np.append(True, space[:-1])[:len(space)])
    if not len(spans):
        return text, len(starts), 0
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, spans >> 32, 1)
    np.add.at(depth, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    gone = np.cumsum(depth[:-1]) > 0
    keep = np.repeat(np.append(True, ~gone), np.diff(np.concatenate([[0], starts, [len(data)]])))
    return data[keep].tobytes(), len(starts), int(gone.sum())


def without_repeats(docs: DataFrame, n_words: str = "n_words", n_removed: str = "n_removed",
                    window: int = 20) -> DataFrame:
    """``docs`` without the words of passages that appear earlier in the corpus.

    A word goes if any ``window`` consecutive words around it also start earlier:
    in a document with a smaller ``doc_id``, or further up in the same one.  Words
    are compared unchanged.  Adds the number of words before the cut and of those
    cut, under the given names.  A null text stays null and has no words; a null
    ``doc_id`` comes before all others.  Rows with equal ``doc_id`` are ordered by
    a hash of their text, and exact repeats of a row count as one document.
    """
    ident, tag, span = (unused(docs, name) for name in ("ident", "tag", "spans"))
    docs = in_small_batches(docs).withColumns({ident: F.coalesce("doc_id", F.lit(-(1 << 63))),
                             tag: F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))})
    spans = (repeated_spans(docs.select(F.col(ident).alias("id"), F.col(tag).alias("tag"), utf8().alias("text")), window)
             .groupBy(F.col("id").alias(ident), F.col("tag").alias(tag))
             .agg(F.collect_list("span").alias(span)))

    @F.arrow_udf("struct<text: binary, n_words: long, n_removed: long>")
    def shortened(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [cut(t.as_py(), np.array(s.as_py() or [], np.int64)) for t, s in zip(texts, spans)]
        kinds = ("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, (_, kind) in enumerate(kinds)],
                                          [name for name, _ in kinds])

    # Called nondeterministic so that no filter on the result computes it a second time.
    joined = docs.join(spans, [ident, tag], "left").withColumn(span, shortened.asNondeterministic()(utf8(), F.col(span)))
    text = F.when(F.col("text").isNotNull(), F.col(f"{span}.text").cast("string"))
    return (joined.withColumns({"text": text, n_words: F.col(f"{span}.n_words"), n_removed: F.col(f"{span}.n_removed")})
            .drop(ident, tag, span))
