"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  The
choice depends on the hash alone, so the sketch of two documents together is the
union of theirs, and the share of one sketch found in another estimates how much
of one document the other contains, however much their lengths differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.shared import saved

#: Separates a sketch's hashes, each of 16 hexadecimal digits.
SEPARATOR = " "


def sketch(text: Column, shingle: int = 5, scale: int = 8) -> Column:
    """The shingle hashes of ``text`` below 1/``scale`` of the range, as sorted longs.

    A text with fewer than ``shingle`` words has one shingle, all of them.  If no
    hash is that low the lowest stands in, so short texts can be compared too; a
    text without words has an empty sketch.
    """
    words = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    def hashes(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle, F.lit(0))
        starts = F.when(F.size(w) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))
    def low(h: Column) -> Column:
        kept = F.filter(h, lambda x: x < -(1 << 63) + (1 << 64) // scale)
        return F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(
            F.filter(F.array(F.array_min(h)), lambda x: x.isNotNull()))
    return _let(_let(words, hashes), low)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` repeats it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_text(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), SEPARATOR)


def containment(a: Column, b: Column) -> Column:
    """The share of the smaller sketch that the other holds, from 0 to 1.

    Two empty sketches are alike; an empty and another one are not.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the one that follows in
    descending order of ``doc_id``; the first follows the last.

    Null texts count as empty; null ids come last and equal ids go by text.  Ranges
    of ids are put in order side by side: each also gets the first document of the
    range that follows, so the texts are shuffled only once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))])
    range_of = F.size(F.filter(cuts, lambda c: c < F.col("key")))
    # One row for each range: its highest id goes to the range above too, the highest of all to the lowest.
    tops = (rows.select("key").groupBy(range_of.alias("range")).agg(F.max("key").alias("top"))
            .withColumn("also", F.coalesce(F.lead("range").over(Window.orderBy("range")),
                                           F.min("range").over(Window.partitionBy()))))
    also = F.create_map(*[F.lit(x).cast("long") for r in tops.collect() for x in (r.top, r.also)] or
                        [F.lit(0).cast("long")] * 2)
    places = F.array_compact(F.array(F.struct(range_of.cast("long").alias("range"), F.lit(False).alias("guest")),
                                     F.when(F.try_element_at(also, "key").isNotNull(),
                                            F.struct(F.try_element_at(also, "key").alias("range"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc("key"), "text")
    return (rows.withColumn("place", F.explode(places)).withColumn("next_text", F.lead("text").over(order))
            .where("not place.guest").select("doc_id", "text", "next_text"))
