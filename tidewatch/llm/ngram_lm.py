"""An interpolated modified Kneser-Ney bigram model of a corpus, and its scores.

Words are numbered by their place among the sorted hashes of all words.  A pair of
words is one 64-bit integer; sorted arrays hold all pairs and their counts.  Spark
deals words and pairs out to shards, each shard is merged and written by one task,
and workers that score texts memory-map the files, so a model may be far larger
than their memory.  Every count is kept: nothing is pruned.

Kneser-Ney needs, besides the counts of pairs, how many different words come before
each word, and how many come after it once, twice, and more often.  A second shuffle
sends each pair's words to where these are counted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.caches import WordCache
from tidewatch.llm.shared import mounted, utf8
from tidewatch.llm.words import word_runs

#: Ends every text, and comes before its first word.  No word holds white space.
END = b"\n"
#: Words that a task counts at once.
BATCH = 1 << 20
SENT = "shard int, kind int, keys binary, counts binary"
#: What is counted for each word: earlier words, and later words seen once, twice, more often.
BEFORE, ONCE, TWICE, OFTEN = range(4)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; higher hashes never have a lower shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _slices(shard: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shard, from, to) of each run of equal items in ``shard``."""
    if len(shard):
        edges = np.concatenate([[0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]])
        yield from ((int(shard[a]), int(a), int(b)) for a, b in zip(edges, edges[1:]))


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and the sum of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _packed(keys: np.ndarray, kind: str) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=keys.dtype.type(0)).astype(kind).tobytes()


def _record(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int32(), pa.int32(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["shard", "kind", "keys", "counts"])


def _store(path: str, data: np.ndarray) -> None:
    """Write an array under a name of this attempt, then rename it."""
    own = f"{path}.{uuid.uuid4().hex}"
    data.tofile(own)
    os.replace(own, path)


def _load(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


def _numbered_texts(texts: Iterable[pa.Scalar]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Texts as lists of lower-cased words, a long one as several, about BATCH words at a time,
    and the place among ``texts`` that each list belongs to.

    Each list begins with the word before it, which for a text's first is END.
    """
    places, held, size = [], [], 0
    for place, text in enumerate(texts):
        last = END
        for run in chain(word_runs(text.as_py().lower()), [[END]]):
            if run:
                places.append(place)
                held.append([last, *run])
                last, size = run[-1], size + len(run)
            if size >= BATCH:
                yield places, held
                places, held, size = [], [], 0
    if held:
        yield places, held


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[bytes]]]:
    return (held for _, held in _numbered_texts(t for batch in batches for t in batch.column(0)))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((shard, list(own)) for shard, own in groupby(rows, key=lambda row: row["shard"]))


def _together(df: DataFrame) -> DataFrame:
    return df.repartition("shard").sortWithinPartitions("shard")


def train(docs: DataFrame, folder: str) -> None:
    """Count the whole texts of ``docs`` and write the model to ``folder``.

    ``folder`` must be new and mounted on every machine.  Lower-cases A-Z; each text
    ends with a token of its own.  Null texts count as empty, repeated rows each count.
    """
    spark, place = docs.sparkSession, mounted(folder)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(utf8().alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in _texts(batches):
            hashes = np.fromiter((xxh64_intdigest(w) for words in lists for w in words[1:]), np.uint64)
            keys, counts = _counted(hashes)
            yield _record([(shard, 0, _packed(keys[a:b], "<u8"), counts[a:b].astype("<u4").tobytes())
                           for shard, a, b in _slices(_shards(keys, shards))])

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(place, exist_ok=True)
        for shard, rows in _by_shard(batches):
            keys, counts = _counted(*_joined(rows, "<u8"))
            _store(f"{place}/{shard}.words", keys)
            _store(f"{place}/{shard}.counts", counts)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())],
                                               "shards": [shards]})

    words = _together(texts.mapInArrow(count_words, SENT)).mapInArrow(write_words, "shard long, words long, tokens long, shards long")
    words.write.parquet(f"{folder}/vocabulary")
    numbered = _numbered(spark.read.parquet(f"{folder}/vocabulary"))
    if numbered[-1] >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(lambda words: _each(find_words(place, numbered, words)[0].astype("<u4")))
        for lists in _texts(batches):
            keys, counts = _counted(np.concatenate([_pairs(ids) for ids in _looked_up(cache, lists, "<u4")]))
            shard = _shards(_mixed(keys), shards)
            order = np.argsort(shard, kind="stable")
            keys, counts = keys[order], counts[order].astype("<u4")
            yield _record([(s, 0, _packed(keys[a:b], "<u8"), counts[a:b].tobytes()) for s, a, b in _slices(shard[order])])

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            keys, counts = _counted(*_joined(rows, "<u8"))
            _store(f"{place}/{shard}.pairs", keys)
            _store(f"{place}/{shard}.times", np.minimum(counts, 255).astype(np.uint8))
            _store(f"{place}/{shard}.often", np.stack([np.flatnonzero(counts >= 255), counts[counts >= 255]]).astype("<i8"))
            first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
            sent = [(-1, 0, b"", np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8").tobytes())]
            for kind, ids in ((BEFORE, np.sort(second)), (ONCE, first[counts == 1]), (TWICE, first[counts == 2]),
                              (OFTEN, first[counts > 2])):
                home = np.searchsorted(numbered, ids.astype(np.int64), "right") - 1
                sent += [(s, kind, _packed(ids[a:b], "<u4"), b"") for s, a, b in _slices(home)]
            yield _record(sent)

    def write_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            if shard < 0:
                level, found = 2, np.sum([np.frombuffer(row["counts"], "<i8") for row in rows], axis=0)
            else:
                links = np.zeros((4, numbered[shard + 1] - numbered[shard]), np.int64)
                for row in rows:
                    ids = np.cumsum(np.frombuffer(row["keys"], "<u4"), dtype=np.int64) - numbered[shard]
                    links[row["kind"]] += np.bincount(ids, minlength=links.shape[1])
                _store(f"{place}/{shard}.links", links.astype("<u4"))
                level, found = 1, np.bincount(np.minimum(links[BEFORE], 5), minlength=6)[1:5]
            pairs = int(links[BEFORE].sum()) if level == 1 else 0
            yield pa.RecordBatch.from_pydict({"level": [level], "pairs": [pairs], **{f"n{i}": [int(n)] for i, n in enumerate(found, 1)}})

    pairs = _together(texts.mapInArrow(count_pairs, SENT)).mapInArrow(write_pairs, SENT)
    links = _together(pairs).mapInArrow(write_links, "level long, pairs long, n1 long, n2 long, n3 long, n4 long")
    links.write.parquet(f"{folder}/frequencies")


def _each(items: np.ndarray) -> Iterator[bytes]:
    """The bytes of each item."""
    data, size = items.tobytes(), items.itemsize
    return (data[i:i + size] for i in range(0, len(data), size))


def _looked_up(cache: WordCache, lists: list[list[bytes]], kind: str | np.dtype) -> list[np.ndarray]:
    """What ``cache`` holds for the words of each list.

    All lists are looked up at once, so each file is opened once for a whole batch.
    """
    known = cache.of(list(chain.from_iterable(lists)))
    return [np.frombuffer(b"".join(map(known.__getitem__, words)), kind) for words in lists]


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Each word's number with that of the word before it."""
    ids = ids.astype(np.uint64)
    return ids[:-1] << np.uint64(32) | ids[1:]


def _joined(rows: list[dict], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that several tasks sent."""
    keys = [np.cumsum(np.frombuffer(row["keys"], kind), dtype=kind) for row in rows]
    return np.concatenate(keys), np.concatenate([np.frombuffer(row["counts"], "<u4") for row in rows]).astype(np.int64)


def _numbered(vocabulary: DataFrame) -> np.ndarray:
    """The number of the first word of each shard, and of all words."""
    rows = vocabulary.collect()  # one for each shard
    sizes = np.zeros(rows[0].shards if rows else 1, np.int64)
    for row in rows:
        sizes[row.shard] = row.words
    return np.append(0, np.cumsum(sizes))


def find_words(place: str, numbered: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, count, links) of ``words``; the number of an unknown one is -1."""
    hashes = np.array([xxh64_intdigest(w) for w in words], np.uint64)
    number, count, links = np.full(len(words), -1), np.zeros(len(words), np.int64), np.zeros((4, len(words)), np.int64)
    order = np.argsort(hashes)
    for shard, a, b in _slices(_shards(hashes[order], len(numbered) - 1)):
        size = int(numbered[shard + 1] - numbered[shard])
        if not size:
            continue
        at, keys = order[a:b], _load(f"{place}/{shard}.words", "<u8")
        found = np.minimum(np.searchsorted(keys, hashes[at]), size - 1)
        known = keys[found] == hashes[at]
        at, found = at[known], found[known]
        number[at], count[at] = found + numbered[shard], _load(f"{place}/{shard}.counts", "<i8")[found]
        if os.path.exists(path := f"{place}/{shard}.links"):
            links[:, at] = _load(path, "<u4").reshape(4, -1)[:, found]
    return number, count, links


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, given how many counts are 1 to 4.

    A corpus too small to have all of them gets half of a count's usual share.
    """
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


WORD_ROW = np.dtype([("number", "<i8"), ("count", "<i8"), ("left", "<f8"), ("alone", "<f8")])


class BigramModel:
    """A trained model: memory-mapped shards and a few totals."""

    def __init__(self, folder: str, numbered: np.ndarray, tokens: int, pairs: int, single: tuple, double: tuple):
        self.place, self.numbered, self.tokens, self.pairs = mounted(folder), numbered, tokens, pairs
        self.single, self.double = discounts(*single), discounts(*double)
        self.words, self.unseen = int(numbered[-1]), single

    def rows(self, words: list[bytes]) -> Iterator[bytes]:
        """A WORD_ROW for each word: what pairs leave to single words after it, and
        its own probability regardless of the word before."""
        number, count, links = find_words(self.place, self.numbered, words)
        rows = np.zeros(len(words), WORD_ROW)
        rows["number"], rows["count"] = number, count
        rows["left"] = np.where(count > 0, self.double[1:] @ links[ONCE:] / np.maximum(count, 1), 1)
        before = links[BEFORE]
        kinds = np.array([*self.unseen[:2], self.words - sum(self.unseen[:2])])
        left = kinds @ self.single[1:] / self.pairs if self.pairs else 1.0
        own = (before - self.single[np.minimum(before, 3)]) / max(self.pairs, 1)
        rows["alone"] = own + left / (self.words + 1)
        return _each(rows)

    def times(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair occurs in the training texts."""
        shard, counts = _shards(_mixed(keys), len(self.numbered) - 1), np.zeros(len(keys), np.int64)
        order = np.argsort(keys)
        order = order[np.argsort(shard[order], kind="stable")]
        for own, a, b in _slices(shard[order]):
            if not os.path.exists(path := f"{self.place}/{own}.pairs") or not len(stored := _load(path, "<u8")):
                continue
            at = order[a:b]
            found = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
            known = stored[found] == keys[at]
            at, found = at[known], found[known]
            counts[at] = _load(f"{self.place}/{own}.times", "u1")[found]
            if (many := counts[at] == 255).any():
                places, real = _load(f"{self.place}/{own}.often", "<i8").reshape(2, -1)
                counts[at[many]] = real[np.searchsorted(places, found[many])]
        return counts

    def scored(self, cache: WordCache, lists: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and score of each list of words."""
        rows = _looked_up(cache, lists, WORD_ROW)
        before, own = np.concatenate([r[:-1] for r in rows]), np.concatenate([r[1:] for r in rows])
        both = np.flatnonzero((before["number"] >= 0) & (own["number"] >= 0))
        times = np.zeros(len(own), np.int64)
        times[both] = self.times(before["number"][both].astype(np.uint64) << np.uint64(32) | own["number"][both].astype(np.uint64))
        direct = (times - self.double[np.minimum(times, 3)]) / np.maximum(before["count"], 1)
        score = np.log10(direct + before["left"] * own["alone"])
        base = np.log10((own["count"] + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        sizes = np.array([len(r) - 1 for r in rows])
        starts = np.cumsum(sizes) - sizes
        return (sizes, *(np.add.reduceat(x, starts) for x in ((own["count"] > 0).astype(np.int64), base, score)))


def load(spark: SparkSession, folder: str) -> BigramModel:
    """The model that :func:`train` wrote to ``folder``."""
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    totals = [F.sum(c).alias(c) for c in ("pairs", "n1", "n2", "n3", "n4")]
    found = {row.level: row[1:] for row in
             spark.read.parquet(f"{folder}/frequencies").groupBy("level").agg(*totals).collect()}
    (pairs, *single), (_, *double) = (found.get(level, (0,) * 5) for level in (1, 2))
    tokens = vocabulary.agg(F.sum("tokens")).first()[0] or 0
    return BigramModel(folder, _numbered(vocabulary), tokens, pairs, single, double)


def scores(model: BigramModel) -> Callable[[Column], Column]:
    """A column function: n_tokens, n_known, base_score and score of binary texts.

    Scores are sums of base-10 logarithms over a text's words and its end: ``score``
    of the model's probabilities, ``base_score`` of word frequencies alone with half
    a count added.  ``n_known`` tokens occur in the training texts.
    """
    kind = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    @F.arrow_udf("struct<" + ", ".join(f"{name}: {of}" for name, of in kind.items()) + ">")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(model.rows)
        for batch in texts:
            found = [np.zeros(len(batch), np.int64 if of == "long" else float) for of in kind.values()]
            for docs, lists in _numbered_texts(batch):
                for total, part in zip(found, model.scored(cache, lists)):
                    np.add.at(total, docs, part)
            yield pa.StructArray.from_arrays([pa.array(f) for f in found], list(kind))

    return score
