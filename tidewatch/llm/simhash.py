"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds, for each of 64 bits, the majority among the hashes of a
text's word shingles, so texts that differ in a few words differ in a few bits.

Linking every pair of fingerprints within ``radius`` bits needs no look at all
pairs: cut into ``radius + 4`` blocks of bits, two such fingerprints agree on at
least four whole blocks.  Each distinct fingerprint goes once to every choice of
four blocks, and those that agree there form a shard with a BK-tree of its own.
At two bits only 22 bits are free within a shard, which bounds its size however
many documents are near copies of each other.  Trees go where their queries go by
shuffle; none is broadcast, since their total size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.bktree import BKTree
from tidewatch.llm.components import components
from tidewatch.llm.shared import columns_of, in_small_batches, saved, unused, utf8
from tidewatch.llm.words import overlapping_runs

AGREEING = 4


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of ``text``: a bit is 1 if set in over half of the hashes.

    Lower-cases A-Z.  Repeated shingles count each time; a text with fewer than
    ``shingle`` words has one shingle, all its words; one with none gives 0.
    """
    ones, total = np.zeros(64, np.int64), 0
    for _, words in overlapping_runs(text.lower(), shingle - 1):
        if len(words) < shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8")
        total += len(hashes)
        for i in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash(shingle: int = 3) -> Callable[[Column], Column]:
    """A column function: the fingerprints of binary texts, as signed longs."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, print): the fingerprint of each whole text."""
    return in_small_batches(docs).select("doc_id", simhash(shingle)(utf8()).alias("print"))


def _block_masks(radius: int) -> list[int]:
    """Masks of every choice of AGREEING blocks of bits, as signed longs."""
    n = radius + AGREEING
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(blocks, AGREEING)]


def _forest(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` that join up one shard, each new link only."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for node, found in BKTree(prints).near(prints, radius):
        for other in found.tolist():
            a, b = find(node), find(other)
            if a != b:
                root[b] = a
                yield node, other


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b) between distinct fingerprints, enough to connect all those that
    chains of steps of at most ``radius`` bits connect."""
    masks = _block_masks(radius)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield from found_in(rows[:last], cuts[:-1])
            held = rows[last:]
        if held is not None:
            yield from found_in(held, np.empty(0, np.int64))

    def found_in(rows: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
        pairs = []
        for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            own = rows[a:b, 2]
            pairs += [(own[i], own[j]) for i, j in _forest(own.view(np.uint64), radius)]
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(pairs).T], ["a", "b"])

    shards = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)]))
    return (prints.select("print").distinct().select("print", shards.alias("shard"))
            .select("shard.choice", "shard.bits", "print")
            .repartition("choice", "bits").sortWithinPartitions("choice", "bits")
            .mapInArrow(search, "a long, b long"))


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """(print, component, component_id) for each distinct fingerprint of ``prints``."""
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = components(links(prints, radius)).withColumnRenamed("node", "print")
    group = saved(first.join(joined, "print", "left")
                  .select("print", "first", F.coalesce("component", "print").alias("component")),
                  "groups")
    smallest = group.groupBy("component").agg(F.min("first").alias("component_id"))
    return group.join(smallest, "component").select("print", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included.  ``fingerprint`` is 16 hexadecimal digits.  Texts without words,
    null ones included, have fingerprint zero and are linked like any other.
    Rows with a null id take part; only a component of nothing else has a null id.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    return prints.join(_groups(prints, radius), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: its smallest id.

    The decision goes back to the documents by id.  Only rows that share their id
    or have none are told apart by their fingerprint, and by text if that is equal.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    groups = saved(_groups(prints, radius), "groups")
    unclear = saved(prints.groupBy("doc_id").count().where("count > 1 or doc_id is null")
                    .select(F.col("doc_id").alias("unclear_id")), "unclear")
    dropped = saved(prints.join(groups, "print").where("doc_id != component_id")
                    .select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    same = docs.doc_id.eqNullSafe(unclear.unclear_id)
    clear = (docs.join(unclear, same, "left_anti")
             .join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti"))

    mark, rank = unused(docs, "mark"), unused(docs, "rank")
    marks = groups.select(F.col("print").alias(mark), F.struct("component", "component_id").alias(rank))
    order = Window.partitionBy(f"{rank}.component").orderBy("text", *columns_of(docs))
    first = (docs.join(unclear, same, "left_semi").withColumn(mark, simhash(shingle).asNondeterministic()(utf8()))
             .join(marks, mark).where(F.col("doc_id").eqNullSafe(F.col(f"{rank}.component_id")))
             .withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1))
    return clear.unionByName(first.select(columns_of(docs)))
