"""Writers of the job outputs: partitioned tables, guarded first loads and exports."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import path_exists

#: Marks of a whole table's first load; Spark's readers pass over such names.
BEGUN, DONE = "_first_load_begun", "_first_load_done"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite: other partitions of the table stay as they are, and
    writing the same rows twice gives the same table as writing them once.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace one partition by ``df``, whose rows all belong there.

    Dynamic overwrite leaves a partition that gets no rows as it was; written by name, a
    partition without rows becomes empty.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def _mark(spark: SparkSession, path: str, name: str) -> None:
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, True).close()


def write_whole(spark: SparkSession, path: str, write: Callable[[], None]) -> None:
    """Run ``write``, which fills an empty table, so that readers see all of it or nothing.

    Many partitions can't be published in one step, but a file can: the table counts as empty
    from the first mark (see :func:`unfinished`) until the second.  After a stop, run it again.
    """
    _mark(spark, path, BEGUN)
    write()
    _mark(spark, path, DONE)


def unfinished(spark: SparkSession, path: str) -> bool:
    """Whether a first load of the table was stopped or still runs."""
    return path_exists(spark, f"{path.rstrip('/')}/{BEGUN}") and not path_exists(spark, f"{path.rstrip('/')}/{DONE}")


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path) or unfinished(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def table_has_rows(spark: SparkSession, path: str) -> bool:
    t = read_table_if_exists(spark, path)
    return t is not None and not t.isEmpty()


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_cols: list[str],
                    mode: str = "overwrite") -> None:
    """Write partitioned by ``partition_col`` with rows clustered by ``cluster_cols``.

    Range partitioning on (partition, cluster columns) gives each task a contiguous slice,
    so files are sorted by the cluster columns (tight Parquet min/max statistics).  A row
    hash ends the range key, so even one cluster value holding a large share of the rows
    is cut into several tasks.
    """
    keys = [partition_col, *cluster_cols]
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    out = (df.repartitionByRange(*[F.col(c) for c in keys], tiebreak)
           .sortWithinPartitions(*keys))
    writer = out.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def partition_versions(spark: SparkSession, path: str, column: str) -> dict[int, str]:
    """A digest of the file names in each integer partition, which every write of it changes."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for folder in fs.listStatus(root):
        name, _, value = folder.getPath().getName().partition("=")
        if folder.isDirectory() and name == column and value.isdigit():
            files = sorted(f.getPath().getName() for f in fs.listStatus(folder.getPath()))
            found[int(value)] = sha256("\n".join(files).encode()).hexdigest()
    return found


def latest_partition(spark: SparkSession, path: str, column: str) -> int | None:
    """Largest integer value of a partition column, from the folder names alone."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root) or unfinished(spark, path):
        return None
    best = None
    prefix = f"{column}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                value = int(name[len(prefix):])
            except ValueError:
                continue
            if fs.listStatus(status.getPath()) and (best is None or value > best):
                best = value
    return best


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small result as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)


def export_values(df: DataFrame, value_col: str, order_col: str, path: str) -> None:
    """Write one value per line, in ``order_col`` order, as a single text file.

    Meant for lookup lists (airlines, airports), whose size is bounded by the dimension,
    not by the flights; the sorted partitions are concatenated in order into one file.
    """
    (df.orderBy(order_col).select(F.col(value_col).cast("string")).coalesce(1)
     .write.mode("overwrite").text(path))


def read_values(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "value")


def export_map(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write a lookup as one JSON object from key to value.

    The entries are merged by one global aggregation; the lookup is bounded by the number
    of airports, so the object stays small.
    """
    obj = df.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))))
                 .alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)


def read_map(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    m = spark.read.text(path).select(F.from_json(F.col("value"), "map<string,string>").alias("m"))
    return m.select(F.explode("m").alias(key, value))
