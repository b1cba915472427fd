"""Prepare a corpus for training: filter, remove repeats, mix sources, and encode.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept.  ``run`` writes each result to shared storage and reads it again,
so a stage never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import byte_bpe, mixing, quality, simhash, substring
from tidewatch.llm.queries import documents, tokenizer_file
from tidewatch.llm.shared import saved, unused


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, host="source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return simhash.one_of_each(docs, shingle=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the corpus.

    ``n_chars`` follows the text, and a document of which nothing is left goes.
    """
    words, cut = unused(docs, "words"), unused(docs, "words_cut")
    shorter = substring.without_repeats(docs, words, cut, window=20).where(f"`{cut}` = 0 or `{cut}` < `{words}`")
    return shorter.withColumn("n_chars", F.when(F.col(cut) > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources have their target weights."""
    return mixing.mixed(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
    return docs
