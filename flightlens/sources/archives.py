"""Zipped CSV archives read on the workers.

Monthly on-time files are published as zip archives holding one CSV.  The archives are
listed and read with Spark's ``binaryFile`` source, so each task opens its own archives;
the CSV members are parsed in chunks with pandas inside ``mapInArrow`` (as text, so no
type is guessed), and the declared types are then applied by column name in the JVM.
"""

from __future__ import annotations

import fnmatch
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.tables import bind_by_name


def _rows_of_archives(columns: list[str], member_glob: str, chunk_rows: int):
    schema = pa.schema([(c, pa.string()) for c in [*columns, "source_file"]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                # Read in place: a batch holds many archives, and a copy would double them.
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    for member in archive.namelist():
                        if not fnmatch.fnmatch(member.rsplit("/", 1)[-1], member_glob):
                            continue
                        with archive.open(member) as fh:
                            for chunk in pd.read_csv(fh, dtype=str, keep_default_na=False,
                                                     na_values=[""], chunksize=chunk_rows):
                                lower = {c.lower(): c for c in chunk.columns}
                                out = pd.DataFrame({c: chunk[lower[c.lower()]] if c.lower() in lower
                                                    else None for c in columns})
                                out["source_file"] = f"{path}!{member}"
                                yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)
    return read


def read_zipped_csv(spark: SparkSession, folder: str, types: list[tuple[str, str]],
                    archive_glob: str = "*.zip", member_glob: str = "*.csv",
                    chunk_rows: int = 5_000) -> DataFrame:
    """Rows of every CSV member of the archives in ``folder``, bound by header name.

    Adds ``source_file`` (archive and member).  Each archive is read by one task, in
    chunks of ``chunk_rows`` rows, so a task holds one archive's bytes and one chunk.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    names = [n for n, _ in types]
    schema = ", ".join(f"`{n}` string" for n in names) + ", source_file string"
    text = files.mapInArrow(_rows_of_archives(names, member_glob, chunk_rows), schema)
    return bind_by_name(text, types + [("source_file", "string")])
