"""Token counts of documents under a unigram vocabulary, from a shared trie.

A pre-token, a word with a mark for the space before it, is cut into the pieces
with the highest total log-probability.  The best score of a prefix does not
depend on what follows, so all distinct pre-tokens of a batch go into one trie,
each shared prefix is scored once, and the nodes where pre-tokens end give their
counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.caches import WordCache
from tidewatch.llm.shared import utf8
from tidewatch.llm.words import word_runs

#: Stands for the white space before a word.
MARK = "▁"

#: Longer pre-tokens share hardly any prefix; each is scored alone, without a trie.
SHARED_LENGTH = 4096


class Unigram:
    """Pieces with log-probabilities.  A character that no piece covers is spelled
    in UTF-8 bytes, each a token with the probability ``rare``."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.rare = min(scores.values(), default=0.0) - math.log(256)
        self.sizes = sorted({len(piece) for piece in scores})
        self.longest = max(self.sizes, default=1)

    def extended(self, tail: str, best: list[tuple[float, int]]) -> tuple[float, int]:
        """The best (score, minus the number of pieces) of a text that ends in ``tail``,
        given those of its shorter prefixes, the longest last.  ``tail`` is as long as
        the longest piece, if the text is.  Of equal scores, fewer pieces win."""
        spelled = len(tail[-1].encode())
        score, count = best[-1]
        found = score + spelled * self.rare, count - spelled
        for size in self.sizes:
            if size > len(tail):
                break
            if (own := self.scores.get(tail[-size:])) is not None:
                score, count = best[-size]
                found = max(found, (score + own, count - 1))
        return found

    def count(self, word: str) -> int:
        """The number of pieces in the best cut of ``word``, in memory that doesn't grow with it."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(self.extended(word[max(end - self.longest, 0):end], best))
            if len(best) > 2 * self.longest:
                del best[:-self.longest]
        return -best[-1][1]

    def counts(self, words: list[str]) -> Iterator[int]:
        """The number of pieces in the best cut of each of ``words``."""
        trie: dict = {}
        found = [0] * len(words)
        for i, word in enumerate(words):
            if len(word) > SHARED_LENGTH:
                found[i] = self.count(word)
                continue
            node = trie
            for letter in word:
                node = node.setdefault(letter, {})
            node.setdefault("", []).append(i)
        best, visits = [(0.0, 0)], [("", 0, trie)]
        while visits:
            tail, depth, node = visits.pop()
            if depth:
                del best[depth:]
                best.append(self.extended(tail, best))
            kept = tail if depth < self.longest else tail[1:]
            for letter, below in node.items():
                if letter:
                    visits.append((kept + letter, depth + 1, below))
                else:
                    for i in below:
                        found[i] = -best[-1][1]
        return iter(found)


def unigram_of(path: str) -> Unigram:
    """The pieces of a sentencepiece model as a unigram vocabulary.

    A BPE model orders its pieces by frequency but has no probabilities; they
    follow Zipf's law, inversely proportional to a piece's place in that order.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda p: len(p) > 1)  # single characters are in every text, but listed last
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return Unigram({piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)})


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCache:
    model = unigram_of(path)
    return WordCache(lambda words: model.counts([MARK + w.decode() for w in words]))


def token_counts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_words, n_tokens): how many words and tokens each whole text has.

    ``model`` is the path of a sentencepiece model.  White space only separates
    words.  Null and empty texts have none of either; repeated rows each count.
    """
    @F.arrow_udf("struct<n_words: long, n_tokens: long>")
    def count(texts: pa.Array) -> pa.Array:
        cache, found = _counter(model), []
        for text in texts:
            words = tokens = 0
            for run in word_runs(text.as_py()):
                words += len(run)
                tokens += sum(map(cache.of(run).__getitem__, run))
            found.append((words, tokens))
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                          ["n_words", "n_tokens"])

    return docs.select("doc_id", count(utf8()).alias("found")).select("doc_id", "found.n_words", "found.n_tokens")
