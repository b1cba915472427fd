"""Quality rules for documents, tightened by how their host does as a whole.

Every document is held against a few rules.  Their failures are summed up by host,
and each host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to them, so a host with three documents is not judged on those alone.  The
verdict goes back to the documents: a host that fails more often than the corpus as a
whole gets no leniency for repeated lines and odd word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewatch.llm.shared import columns_of, in_small_batches, saved, unused, utf8
from tidewatch.llm.words import word_runs

SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes of a UTF-8 character after its first.
NOT_COUNTED = b"\t\n\v\f\r " + bytes(range(0x80, 0xC0))
FEATURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Too little text, or too repetitive: enough to reject a document.
BASE = ("n_words < 50", "100 * n_repeat_words > 50 * n_words")
#: Each is enough to reject a document.  Symbol junk is spread over all hosts.
HARD = (*BASE, "10 * n_symbols > n_words")
#: These reject a document only if its host fails more often than others.
SOFT = ("10 * n_dup_lines > 3 * n_lines", "word_chars < 3 * n_words", "word_chars > 12 * n_words")


def _repeated(words: np.ndarray, window: int = 3) -> int:
    """How many words lie in windows that occur at least twice."""
    if len(words) <= window:
        return 0
    n, key = len(words) - window + 1, np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:n + i]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(words), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = again.copy()
    for i in range(1, window):
        covered[i:] |= again[:-i]
    return int(covered.sum())


def measured(text: bytes) -> tuple[int, ...]:
    """The FEATURES of a text.

    Words, their characters, symbols, lines with a word, those of them that equal
    an earlier line, and words in three-word windows that occur twice or more.
    """
    hashes = [np.fromiter(map(hash, run), np.int64, len(run)) for run in word_runs(text)]
    words = np.concatenate(hashes).view(np.uint64) if hashes else np.empty(0, np.uint64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), _repeated(words))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FEATURES]))
def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The FEATURES of binary texts."""
    for batch in texts:
        rows = np.array([measured(t.as_py()) for t in batch], np.int64).reshape(-1, len(FEATURES))
        yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(FEATURES))


def _any(rules: tuple[str, ...], of: str) -> Column:
    text = " or ".join(f"({rule})" for rule in rules)
    for name in FEATURES:
        text = text.replace(name, f"`{of}`.{name}")
    return F.expr(text)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates among ``hosts`` (n, failed), by moments.

    How far the rates vary beyond what chance gives for so many documents is their
    real variance.  Where there is none the prior outweighs every host.
    """
    rate = "sum(failed) / sum(n)"
    total, squares, count, mean = hosts.agg(
        F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n")), F.count("*"), F.expr(rate)).first()
    if not total or not 0 < mean < 1:
        return (1.0, 1.0) if not total else (mean * 1e6 + 1e-6, (1 - mean) * 1e6 + 1e-6)
    spread = hosts.agg(F.sum(F.col("n") * (F.col("failed") / F.col("n") - mean) ** 2)).first()[0]
    free = total - squares / total - (count - 1)
    alike = (spread / (mean * (1 - mean)) - (count - 1)) / free if free > 0 else 0
    weight = 1 / min(max(alike, 1e-6), 0.5) - 1
    return mean * weight, (1 - mean) * weight


def host_verdicts(checked: DataFrame, most: float = 1.1) -> DataFrame:
    """(host, host_rate, host_failed) from ``checked`` (host, failed), a row for each document.

    A host fails if its shrunk rate is over ``most`` times the rate of all documents.
    """
    hosts = saved(checked.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")),
                  "hosts")
    a, b = beta_prior(hosts)
    rate = (F.col("failed") + a) / (F.col("n") + a + b)
    return saved(hosts.select("host", rate.alias("host_rate"), (rate > most * a / (a + b)).alias("host_failed")), "verdicts")


def judged(docs: DataFrame, host: str = "source", most: float = 1.1) -> DataFrame:
    """(doc_id, host, FEATURES, base_failed, host_rate, kept) for each row of ``docs``.

    ``base_failed`` tells if a BASE rule fails.  A document is kept unless it fails
    a HARD rule, or a SOFT one while its host's shrunk failure rate is above ``most``
    times that of all documents.  Null texts have no words; a null host is a host.
    """
    found = saved(in_small_batches(docs).select("doc_id", F.col(host).cast("string").alias("host"), features(utf8()).alias("f")), "features")
    found = found.withColumns({"base_failed": _any(BASE, "f"), "rejected": _any(HARD, "f"), "failed": _any(HARD + SOFT, "f")})
    verdicts = host_verdicts(found, most).withColumnRenamed("host", "of_host")
    return found.join(verdicts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "doc_id", "host", "f.*", "base_failed", "host_rate",
        (~F.col("rejected") & ~(F.col("failed") & F.col("host_failed"))).alias("kept"))


def good_documents(docs: DataFrame, host: str = "source", most: float = 1.1) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, unchanged.

    Texts are measured twice rather than shuffled: only host verdicts are joined.
    """
    name = unused(docs, "measured")
    # Called nondeterministic so that no filter computes it a second time.
    found = in_small_batches(docs).withColumn(name, features.asNondeterministic()(utf8()))
    checked = found.select(F.col(host).cast("string").alias("host"), _any(HARD + SOFT, name).alias("failed"))
    bad = host_verdicts(checked, most).where("host_failed").select(F.col("host").alias(unused(docs, "bad_host")))
    strict = found.where(~_any(HARD, name))
    lenient = F.col(host).cast("string").eqNullSafe(F.col(bad.columns[0])) & _any(SOFT, name)
    return strict.join(bad, lenient, "left_anti").select(columns_of(docs))
