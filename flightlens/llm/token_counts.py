"""Token counts of whole texts under a sentencepiece BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.merges import PieceCounter
from flightlens.llm.texts import buffers, slices

@cache
def piece_counter(model_file: str) -> PieceCounter:
    """One counter for each worker process."""
    return PieceCounter(model_file)


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as the sentencepiece library would, without special tokens.

    The words of a batch that were not met before are merged together in ragged arrays (see
    ``Merges``); each worker remembers the counts of some millions of words.  ``model_file``
    must be readable on every executor.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  A null or empty text has 0 of both; a null
    ``doc_id`` stays null.  Other columns of the input are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).cast(pa.int64())
            # The vocabulary writes a space as this character, so a text's own one counts alike.
            texts = pc.replace_substring(texts, "▁", " ")
            offsets, data = buffers(pc.binary_join_element_wise("", texts, " "))
            for a, b in slices(offsets):
                tokens = counter.count(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), sizes.slice(a, b - a), pa.array(tokens)],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
