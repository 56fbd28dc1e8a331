"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part: crc32 of its id as text, mod ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def sampled(ids: DataFrame, rows: int, seed: int = 1) -> DataFrame:
    """About ``rows`` rows of a table with a ``doc_id``, always the same ones; all if it has fewer."""
    count = ids.count()
    if count <= rows:
        return ids
    return ids.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**30)) < int(rows / count * 2**30))


def labelled(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents; ``labels`` has ``doc_id`` and ``label``."""
    chosen = sampled(labels.where("label IS NOT NULL AND doc_id IS NOT NULL"), rows)
    return documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def excerpts(text: Column, pieces: int, length: int) -> Column:
    """The whole text, or of a longer one ``pieces`` parts of ``length`` characters, evenly from start to end."""
    step = (F.length(text) - length) / (pieces - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(length)))
    return F.when(F.length(text) > pieces * length, parts).otherwise(F.array(F.coalesce(text, F.lit(""))))
