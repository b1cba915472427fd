"""Token-id files: flat unsigned integers with 64-bit document offsets.

A folder of token files holds, for each shard ``NNNNN`` of the corpus,

* ``NNNNN.tokens``: the ids of its documents one after another, as little-endian
  unsigned integers of 16 bits if the vocabulary allows, else 32 bits;
* ``NNNNN.offsets``: where each document starts in that file, and the end, in
  ids, as 64-bit integers;
* ``NNNNN.docs``: the documents' ids as 64-bit integers (``NULL_ID`` for null);
* ``shards``: a Parquet table with each shard's counts and its ``base``, the
  number of ids in all shards before it.

Documents lie in ascending order of ``doc_id``, nulls first, so ``base`` plus an
offset is a document's place in the whole corpus.  Readers memory-map the files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.caches import WordCache
from tidewatch.llm.shared import mounted, utf8

NULL_ID = -(1 << 63)
#: Documents that are encoded at once.
ROWS = 4000


#: Letters of Latin scripts that are one character in lower case too, and marks after them.
SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?]*)")
PROBES = "École", "STRASSE,", "naïveté..", "x", "Qqzzxyw!?", "ǅungla"


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it
    is visible, else the next one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in seen} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(seen)))}


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[WordCache, str]:
    """Cached ids of single words, as bytes, and their integer type.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are the ids of its words.  Most of its time goes into splitting and
    cleaning.  Simple words need neither: their letters go to its model at once, if
    that gives the same ids for some probes.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    kind = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    model, characters = tokenizer.model, _byte_characters()

    @lru_cache(maxsize=10_000)
    def whole(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def simple(letters: str, marks: str) -> list[int]:
        spelled = letters.lower()
        if not spelled.isascii():
            spelled = spelled.encode().decode("latin-1").translate(characters)
        ids = [token.id for token in model.tokenize(spelled)]
        return ids + whole(marks) if marks else ids

    shortcut = all(simple(*SIMPLE.fullmatch(word).groups()) == whole(word) for word in PROBES)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in map(bytes.decode, words):
            parts = SIMPLE.fullmatch(word) if shortcut else None
            yield array("H" if kind == "<u2" else "I", simple(*parts.groups()) if parts else whole(word)).tobytes()

    return WordCache(encode), kind


def encode_texts(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one after another, and how many each has.

    Each distinct word is looked up once for all texts.
    """
    cache, kind = _encoder(tokenizer)
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    found = list(map(cache.of(distinct).__getitem__, distinct))
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // np.dtype(kind).itemsize
    ids = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(np.frombuffer(b"".join(found), kind)))
    places = words.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[places]))[np.asarray(split.offsets) - split.offsets[0].as_py()]
    return ids.take(words.indices).flatten().to_numpy(), np.diff(ends)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text and write the corpus as token files in ``folder``.

    ``tokenizer`` is the path of a tokenizer file that drops white space;
    ``end_id`` follows each document.  A null text is an empty document; rows
    with equal ``doc_id`` are all written, in order of their text.  ``folder``
    must be new and mounted on every machine.  A task writes under a name of its
    own and renames at its end, so a repeated or lost task leaves no half file.
    """
    spark, place = docs.sparkSession, mounted(folder)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _encoder(tokenizer)[1]
        shard, docs_seen, ids_seen = TaskContext.get().partitionId(), 0, 0
        os.makedirs(place, exist_ok=True)
        parts = ("tokens", "offsets", "docs")
        own = [f"{place}/.{shard:05d}.{part}.{uuid.uuid4().hex}" for part in parts]
        with open(own[0], "wb") as tokens, open(own[1], "wb") as offsets, open(own[2], "wb") as ids:
            for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
                found, lengths = encode_texts(batch.column(1), tokenizer)
                tokens.write(np.insert(found, np.cumsum(lengths), end_id).tobytes())
                lengths += 1
                offsets.write((ids_seen + np.cumsum(lengths) - lengths).astype("<i8").tobytes())
                ids.write(batch.column(0).fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                docs_seen, ids_seen = docs_seen + batch.num_rows, ids_seen + int(lengths.sum())
            offsets.write(np.array([ids_seen], "<i8").tobytes())
        for name, part in zip(own, parts, strict=True):
            os.replace(name, f"{place}/{shard:05d}.{part}")
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "n_docs": [docs_seen], "n_tokens": [ids_seen], "kind": [kind]})

    ordered = (docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text"))
    written = ordered.mapInArrow(write, "shard long, n_docs long, n_tokens long, kind string")
    written.write.parquet(f"{folder}/counts")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/counts")  # one row for each shard
     .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/shards"))


def open_shard(folder: str, shard: int, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-mapped ids, offsets and document ids of one shard."""
    def mapped(part: str, of: str) -> np.ndarray:
        path = f"{mounted(folder)}/{shard:05d}.{part}"
        return np.memmap(path, of, "r") if os.path.getsize(path) else np.empty(0, of)

    return mapped("tokens", kind), mapped("offsets", "<i8"), mapped("docs", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of the token files in ``folder``.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens, offsets, docs = open_shard(folder, row["shard"], row["kind"])
            for i in range(0, len(docs), 10_000):
                at, names = offsets[i:i + 10_001], docs[i:i + 10_000]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == NULL_ID), pa.array(row["base"] + at[:-1]),
                     pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(f"{folder}/shards")
    return (shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
