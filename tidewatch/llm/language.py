"""Languages of documents, and of the spans of mixed-language ones.

The scripts of a word's letters narrow down its languages, letter triples learned
from labelled documents score it for each of them, and a Viterbi search with a
penalty for every switch labels whole spans instead of single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.caches import WordCache
from tidewatch.llm.shared import saved

#: Code points of the scripts, first and last; those in no range are one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)], "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
_letters = regex.compile(r"\p{L}+")


@lru_cache(maxsize=1 << 16)
def script_of(letter: str) -> str:
    point = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= point <= b for a, b in ranges)), "other")


class LanguageModel:
    """Scores of words for each language, from counts of letter triples."""

    def __init__(self, counts: dict[str, dict[str, int]], switch: float = 15.0):
        """``counts``: for each triple, how often each language has it; ``switch``:
        what a change of language costs, in natural logarithms."""
        self.switch, self.langs = switch, sorted({lang for by in counts.values() for lang in by})
        place = {lang: i for i, lang in enumerate(self.langs)}
        table = np.zeros((len(counts) + 1, len(self.langs)))
        scripts: dict[str, np.ndarray] = {}
        for row, (triple, by) in enumerate(counts.items()):
            script = scripts.setdefault(script_of(triple.strip()[0]), np.zeros(len(self.langs)))
            for lang, n in by.items():
                table[row, place[lang]] = n
                script[place[lang]] += n
        total = table.sum(axis=0)
        scores = np.log((table + 0.5) / (total + 0.5 * len(table)))
        self.rows = {triple: row for row, triple in enumerate(counts)}
        self.scores = scores - scores.max(axis=1, keepdims=True, initial=-np.inf)
        #: For each script the languages that write at least a hundredth of their text in it.
        self.written = {name: n >= 0.01 * total for name, n in scripts.items() if (n >= 0.01 * total).any()}
        self.any = np.ones(len(self.langs), bool)
        self.cache = WordCache(self._scored)

    def _scored(self, words: list[str]) -> Iterator[bytes]:
        """A score for each language of each word; its best one has 0."""
        get, rest = self.rows.get, len(self.rows)
        triples = [get(padded[i:i + 3], rest) for padded in (f" {w} " for w in words) for i in range(len(padded) - 2)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        scores = np.add.reduceat(self.scores[triples], np.cumsum(sizes) - sizes)
        written = np.stack([self.written.get(script_of(w[0]), self.any) for w in words])
        scores = np.where(written, scores, scores.min(axis=1, keepdims=True) - 2 * self.switch)
        scores = (scores - scores.max(axis=1, keepdims=True)).astype("<f4")
        data, size = scores.tobytes(), 4 * len(self.langs)
        return (data[i:i + size] for i in range(0, len(data), size))

    def _path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path through ``scores``."""
        best = int(scores.sum(axis=0).argmax())
        # If no stretch gains more than one switch costs, no way out and back pays.
        gains = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
        lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
        if (gains - lowest).max() <= self.switch:
            return np.full(len(scores), best)
        total, back = [0.0] * scores.shape[1], []
        for row in scores.tolist():
            top = max(total)
            source, least = total.index(top), top - self.switch
            back.append([i if own >= least else source for i, own in enumerate(total)])
            total = [max(own, least) + s for own, s in zip(total, row)]
        path, at = np.empty(len(scores), np.int64), total.index(max(total))
        for i in range(len(scores) - 1, -1, -1):
            path[i] = at
            at = back[i][at]
        return path

    def label(self, text: str) -> tuple[str, float, list[dict]]:
        """(language of most letters, their share, spans of words) of ``text``."""
        words = _letters.findall(text.lower())
        if not words or not self.langs:
            return "und", 0.0, []
        known = self.cache.of(words)
        path = self._path(np.frombuffer(b"".join(map(known.__getitem__, words)), "<f4").reshape(len(words), -1))
        letters = np.bincount(path, np.fromiter(map(len, words), np.int64, len(words)), len(self.langs))
        at = np.append(np.flatnonzero(np.append(True, path[1:] != path[:-1])), len(path))
        spans = [{"lang": self.langs[path[a]], "start": int(a), "words": int(b - a)} for a, b in zip(at, at[1:])]
        return self.langs[letters.argmax()], float(letters.max() / letters.sum()), spans


def learn(docs: DataFrame, sample: int = 20_000, triples: int = 100_000, each: int = 10_000,
          switch: float = 15.0) -> LanguageModel:
    """A model from the text and lang of ``docs``, where neither is null.

    Reads about ``sample`` whole texts of each language, chosen by a hash, or all if
    it has no more; exact copies count once.  Keeps the ``triples`` most frequent letter
    triples, and those that make up at least one in ``each`` of a language's, which are
    at most ``each``.  So a rare language is learned as well as in a small table, and
    the model grows only with the number of languages.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    shares = saved(labelled.groupBy("lang").agg((sample / F.approx_count_distinct("text")).alias("share")), "shares")
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    chosen = labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text").distinct()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counted = chosen.select("lang", words.alias("word")).groupBy("lang", "word").count()
    triple = F.explode(F.transform(F.sequence(F.lit(1), F.length("word")),
                                   lambda i: F.substring(F.concat(F.lit(" "), "word", F.lit(" ")), i, F.lit(3))))
    found = saved(counted.select("lang", "count", triple.alias("triple")).groupBy("triple", "lang")
                  .agg(F.sum("count").alias("n")), "triples")
    written = found.groupBy("lang").agg(F.sum("n").alias("written"))
    by_triple = found.join(written, "lang").groupBy("triple").agg(
        F.sum("n").alias("total"), F.max(F.col("n") * each >= F.col("written")).alias("common"),
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    kept = by_triple.orderBy(F.desc("total"), "triple").limit(triples), by_triple.where("common").orderBy("triple")
    return LanguageModel({row.triple: row.by for part in kept for row in part.select("triple", "by").collect()}, switch)


def languages(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """(doc_id, ``keep``, lang_pred, score, spans) for the whole text of each row of ``docs``.

    ``lang_pred`` is the language of most letters and ``score`` their share; ``spans``
    has the language, first word and number of words of each stretch.  A text that
    is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: long, words: long>>>")
    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
            pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())])))])
        for batch in texts:
            found = (shared.value.label(text.as_py() or "") for text in batch)
            yield pa.array([dict(zip(("lang_pred", "score", "spans"), f)) for f in found], kind)

    return docs.select("doc_id", *keep, label("text").alias("found")).select("doc_id", *keep, "found.*")
