"""Preparation of a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` are the documents that the stage before
it kept and ``sf_dir`` is the folder of tables, and returns a DataFrame.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.decontamination import benchmark_matches
from flightlens.llm.near_duplicates import near_duplicates
from flightlens.llm.packing import pack_documents
from flightlens.llm.queries import tokenizer_file
from flightlens.llm.secrets import redact_secrets
from flightlens.llm.toxicity import toxicity, train_severity
from flightlens.session import scratch_path
from flightlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a model fitted on the labelled ones."""
    model = train_severity(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(toxicity(docs, model).where("toxic").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80% alike.

    Of rows that repeat a ``doc_id``, one stays.
    """
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not again.isEmpty():
        docs = (docs.join(again, "doc_id", "left_anti").select(docs.columns)
                .union(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)))
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each secret; documents stay."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
