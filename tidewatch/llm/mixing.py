"""Mixing sources to target weights by Pareto order sampling.

Each source takes a number of words.  What it takes beyond whole copies of all its
documents is sampled: a document's inclusion odds follow from the share that is
still missing and grow with its size, and documents rank by random odds divided by
inclusion odds.  Those that rank first, up to the missing words, are taken once more.
Long documents are so repeated sooner than short ones, which are learned by heart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.shared import columns_of, saved
from tidewatch.llm.words import WORD

#: Ranks are first counted in this many bins, and the bin that holds a source's
#: limit in as many again, so that only a few documents are put in order.
BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, mean_size, target) of each source in ``sizes`` (source, size).

    Sources in order of code points, null last, have ``weights`` in turn and share
    ``share`` times all words.  None gets over ``most`` times its own words; what
    that leaves goes to the others by weight.  So each gets its limit or the same
    number of words a unit of weight, whichever is less, and that number is the
    highest that any point in the order of their limits gives.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
               .withColumn("limit", F.col("source_size") * most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (sources.withColumn("unit", left / F.sum("weight").over(onward))
            .withColumn("unit", F.max("unit").over(everything))
            .select("source", "source_size", "mean_size", F.least("limit", F.col("unit") * F.col("weight")).alias("target")))


def _ranked(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` (doc_id, digest, size, chance, mean_size) with their ``rank``, null if ``chance`` is 0.

    A document of its source's mean size has the odds of ``chance``, one of twice
    that size has twice those odds.  The ratio is mapped to 0 to 1, which keeps the order.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "digest"), 11) + 0.5) / float(1 << 53)
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.greatest("size", F.lit(1)) / F.col("mean_size")
    odds = draw / (1 - draw) / inclusion
    return rows.withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)))


def _for_source(rows: DataFrame, of: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``of`` has for their source; null is a source."""
    of = of.withColumnRenamed("source", "of_source")
    return rows.join(of, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def _reached(rows: DataFrame, bins: str) -> DataFrame:
    """For each source, the bin of ``rows`` in which its words pass what is missing,
    and the words before it."""
    counted = rows.groupBy("source", bins).agg(
        F.sum("size").alias("words"), F.first("missing").alias("missing"), F.first("before").alias("base"))
    through = F.col("base") + F.sum("words").over(Window.partitionBy("source").orderBy(bins))
    return (counted.withColumn("through", through).where("through > missing").groupBy("source")
            .agg(F.min(F.struct(bins, (F.col("through") - F.col("words")).alias("before"))).alias("at"))
            .select("source", F.col(f"at.{bins}").alias("limit"), F.col("at.before").alias("passed")))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """How to mix documents: one row for each source.

    ``sizes`` has doc_id, digest, source and size.  Returns source, source_size,
    target, whole (copies of every document), chance (of one more) and last, the
    (rank, doc_id, digest) of the last document taken once more; null means all.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = saved(source_targets(sizes, weights, share, most)
                    .withColumn("whole", F.floor(rate + 1e-9))
                    .withColumn("chance", F.when(rate - F.col("whole") > 1e-9, rate - F.col("whole")).otherwise(0.0))
                    .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")), "sources")
    ranked = (_ranked(_for_source(sizes, sources), seed).where("rank is not null")
              .withColumns({"before": F.lit(0).cast("long"), "coarse": F.floor(F.col("rank") * BINS),
                            "fine": F.floor(F.col("rank") * BINS * BINS)}))
    coarse = saved(_reached(ranked, "coarse"), "limits")
    edge = _for_source(ranked, coarse).where("coarse = limit").withColumn("before", F.col("passed"))
    fine = saved(_reached(edge.drop("limit", "passed"), "fine"), "limits")

    # Few documents are left.  The one that passes the limit counts if that ends nearer to it.
    key = F.struct("rank", "doc_id", "digest")
    through = F.col("passed") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank", "doc_id", "digest").rowsBetween(Window.unboundedPreceding, 0))
    near = (_for_source(ranked, fine).where("fine = limit").withColumn("through", through)
            .where("through - size / 2 <= missing").groupBy("source").agg(F.max(key).alias("last")))
    before = F.struct((F.col("limit") / float(BINS * BINS)).alias("rank"), F.lit(None).cast("long").alias("doc_id"),
                      F.lit(None).cast("long").alias("digest"))
    last = fine.select("source", before.alias("start")).join(
        near.withColumnRenamed("source", "near"), F.col("source").eqNullSafe(F.col("near")), "left")
    last = last.select(F.col("source").alias("of"), F.coalesce("last", "start").alias("last"))
    return saved(sources.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "missing"), "plan")


def sized(docs: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, digest, source, size): the words of each text, and a hash of it; and ``more`` columns."""
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *more)


def copies(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` (doc_id, digest, source, size and others) with their source's plan and
    ``copies``, how often the mix takes each."""
    more = F.col("rank").isNotNull() & F.coalesce(F.struct("rank", "doc_id", "digest") <= F.col("last"), F.lit(True))
    return (_ranked(_for_source(rows, plan), seed).withColumn("copies", F.col("whole") + more.cast("long"))
            .drop("rank", "last", "whole", "chance", "mean_size"))


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """(doc_id, digest, source, size, source_size, target, copies) for each row.

    ``size`` is the number of words (null text: 0) and ``copies`` how often the mix
    takes the document; ``targets`` go to :func:`source_targets`.  Random numbers
    depend on ``seed``, ``doc_id`` and the text alone, so runs agree, and exact
    repeats of a row are taken alike.  A source ends within about one document of
    its target.
    """
    sizes = saved(sized(docs), "sizes")
    return copies(sizes, mixing_plan(sizes, seed=seed, **targets), seed)


def mixed(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it has copies.

    Only the sources' plan, a row for each, is joined to the documents.
    """
    plan = mixing_plan(saved(sized(docs), "sizes"), seed=seed, **targets)
    rows = sized(docs, F.struct(*columns_of(docs)).alias("row"))
    return (copies(rows, plan, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))
