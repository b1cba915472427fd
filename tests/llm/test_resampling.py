"""Importance resampling and its distributed selection against plain versions."""

import random

from pyspark.sql import functions as F

import brute
from test_operators import by_id
from tidewatch.llm import resampling
from tidewatch.llm.quickselect import kth_key, numbered


def keys(spark, values):
    rows = [((a, b),) for a, b in values]
    return spark.createDataFrame(rows, "key struct<a: long, b: long>").repartition(3)


def test_kth_key(spark):
    draw = random.Random(2)
    values = [(draw.randrange(40), draw.choice([None, 1, 2, 3])) for _ in range(500)]
    rows = keys(spark, values)
    order = sorted(values, key=lambda v: (v[0], v[1] or 0))
    for k in (1, 2, 250, 499, 500):
        found = kth_key(rows, k, pivots=4)
        assert rows.select(found.alias("k")).first().k == order[k - 1]
    assert kth_key(rows, 0) is None and kth_key(rows, 501) is None
    assert kth_key(keys(spark, []), 1) is None


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("part"))
    found = numbered(rows, [F.col("part").desc()], "place").collect()
    assert {r.place: r.part for r in found} == {i + 1: 999 - i for i in range(1000)}


def test_resample(spark, docs, texts, empty, repeated):
    target = [texts[1], texts[2], None, "Naïve CAFÉ-42 café"]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    want = brute.resampled(texts, target, percent=40)
    found = resampling.resample(docs, wanted, percent=40)
    assert by_id(found, "n_features", "weight", "score", "rank") == want
    drawn = resampling.drawn_documents(docs, wanted, percent=40)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in want.items() if row[3]}
    assert resampling.resample(empty, wanted).count() == 0
    assert resampling.resample(docs, wanted.limit(0)).count() == len(texts)
    ranks = sorted((r.rank or 0, r.doc_id or 0) for r in resampling.resample(repeated, wanted, percent=50).collect())
    assert len(ranks) == repeated.count() and [r for r, _ in ranks if r] == [1, 2]


def test_features_of_a_text_longer_than_one_run():
    text = b"First " + b"x" * (5 << 20) + b" two words " * 3
    parts = list(resampling.feature_buckets(text, 2, 1000))
    words = text.lower().split()
    want = [resampling.crc32(w) % 1000 for w in words], [resampling.crc32(b" ".join(p)) % 1000 for p in zip(words, words[1:])]
    assert [sorted(sum((p.tolist() for p in parts[i::2]), [])) for i in (0, 1)] == [sorted(w) for w in want]
