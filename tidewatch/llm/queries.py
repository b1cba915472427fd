"""Jobs over a folder of tables, each with the settings meant for production.

Every function takes the session and the folder that holds ``documents.parquet``,
and applies one operator to all documents.  Tokenizer files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewatch.llm import (byte_bpe, conversations, language, mixing, ngram_lm, quality, resampling, simhash,
                           sketch, substring, token_counts, token_files, web_archives)
from tidewatch.llm.shared import shared_folder, utf8


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The part of ``parts`` that a document's id falls into; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files; return each one's place and checksum."""
    target = shared_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, target)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, folder), shingle=3, radius=2)


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and unigram tokens every document has."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


@F.arrow_udf(StringType())
def _words_sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(b" ".join(t.as_py().split())).hexdigest() for t in texts])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in passages that occur earlier, and a digest of the rest."""
    docs = substring.without_repeats(documents(spark, folder).select("doc_id", "text"), window=20)
    return docs.select("doc_id", "n_words", "n_removed", _words_sha256(utf8()).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(ids: pa.Array) -> pa.Array:
        found = []
        for own in byte_bpe.id_lists(ids):
            said = hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest()
            found.append((len(own), said, hashlib.sha256(byte_bpe.decode(own, ranks)).hexdigest()))
        kinds = pa.int64(), pa.string(), pa.string()
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = byte_bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), ranks)
    return docs.select("doc_id", digests("ids").alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    return mixing.mix(documents(spark, folder), weights=(5, 2, 1), share=1.5, most=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def scaled_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sketch, compared with an edited copy and with the next document.

    The edited copy ends, from the middle on, with the beginning of the next document.
    """
    docs = sketch.with_next(documents(spark, folder))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    docs = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       *[sketch.sketch(F.col(name)).alias(name) for name in ("text", "edited", "next_text")])
    return docs.select("doc_id", "n_chars", "edited_sha256", sketch.as_text(F.col("text")).alias("fingerprint"),
                       sketch.as_text(F.col("edited")).alias("edited_fingerprint"),
                       sketch.containment(F.col("text"), F.col("edited")).alias("near_edited"),
                       sketch.containment(F.col("text"), F.col("next_text")).alias("near_next"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, given its source's record."""
    return quality.judged(documents(spark, folder), host="source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder).withColumn("held_out", _fold(4) == 2)
    model = language.learn(docs.where("not held_out").select("text", "lang"))
    return language.languages(docs.select("doc_id", "text", "held_out"), model, "held_out")


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of four fifths of them."""
    target = shared_folder(spark, "bigrams")
    docs = documents(spark, folder).withColumn("held_out", _fold(5) == 1)
    ngram_lm.train(docs.where("not held_out").select("text"), target)
    model = ngram_lm.load(spark, target)
    found = docs.select("doc_id", "held_out", ngram_lm.scores(model)(utf8()).alias("found"))
    return found.select("doc_id", "held_out", "found.n_tokens", "found.n_known",
                        F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score",
                        F.pow(10.0, -F.col("found.score") / F.col("found.n_tokens")).alias("perplexity"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the texts of ``benchmark``."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet").select("text")
    return resampling.resample(documents(spark, folder), target, percent=25)


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    written = web_archives.write_archives(pages, shared_folder(spark, "web-archives"))
    return web_archives.read_archives(written, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, the cheapest edits that mend it, and a digest of the result."""
    plans = conversations.repair_plans(turns)
    found = conversations.digests(conversations.repaired(turns, plans)).withColumnRenamed("conv_id", "of")
    nothing = hashlib.sha256().hexdigest()
    return (plans.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")))
