"""Table reads and writes, plus a size-checked broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size a side may have to be broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A named Parquet table under ``root``, optionally projected (the scan reads only those columns)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A named Parquet table under ``root`` as a stream of its files.

    The table is a folder of files, each read once, also those added later, or a single file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    # A stream reads folders only; the filter leaves this one file.
    return reader.option("pathGlobFilter", path.getName()).parquet(root)


def scan_bytes(df: DataFrame) -> int:
    """Optimizer size estimate of ``df``; for a file scan, the total size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, creating it on first use."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a derived Parquet table wholesale."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and read it back, cutting the lineage at a stored table.

    With ``partition_by`` the table is stored in one folder per value, so filters on
    those columns prune whole folders; columns come back in their original order.
    """
    replace_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def materialize_by_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like :func:`materialize`, but stored in buckets of ``key``.

    A join on ``key`` then shuffles only its other side, never the stored rows.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark writes buckets only for a named table. Its files are external, so they outlive the name.
    name = f"stored_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
     .option("path", path).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if the optimizer's size estimate is within ``max_bytes``.

    No job runs for this. Above the bound the plain DataFrame is returned and the join
    shuffles, with AQE free to re-plan it.
    """
    return F.broadcast(df) if scan_bytes(df) <= max_bytes else df
