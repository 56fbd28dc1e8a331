"""The corpus operators as jobs over a folder of tables: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.alignment import align_tokens
from flightlens.llm.decontamination import benchmark_matches
from flightlens.llm.divergence import quality_rules
from flightlens.llm.languages import text_languages, train_languages
from flightlens.llm.near_duplicates import near_duplicates
from flightlens.llm.neighbours import nearest_neighbours
from flightlens.llm.packing import pack_documents
from flightlens.llm.quality import text_quality, train_quality
from flightlens.llm.samples import held_out
from flightlens.llm.secrets import secret_spans
from flightlens.llm.sharding import curve_shards
from flightlens.llm.token_counts import token_counts
from flightlens.llm.toxicity import toxicity, train_severity
from flightlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a 32,000-piece vocabulary, and which exceed 4,096."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards along a curve through their source, language and size."""
    return curve_shards(read_table(spark, folder, "documents"), ["source", "lang", "size"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return toxicity(documents, train_severity(documents, read_table(spark, folder, "labels")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, plain or encoded."""
    return secret_spans(read_table(spark, folder, "documents"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for each vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    documents = read_table(spark, folder, "documents")
    known = documents.where(~held_out("doc_id", 3, 1)).select("doc_id", F.col("lang").alias("label"))
    named = text_languages(documents, train_languages(documents, known))
    return named.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    known = (read_table(spark, folder, "labels").where(~held_out("doc_id", 4, 2))
             .select("doc_id", F.col("quality").alias("label")))
    scored = text_quality(documents, train_quality(documents, known))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and line counts, and whether its language's usual spread keeps it."""
    return quality_rules(read_table(spark, folder, "documents"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under two vocabularies, aligned, with a digest of the groups."""
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
