"""JSONL export of the warehouse collections, with key-based resume.

Each collection is written as numbered JSONL part files of at most ``batch_size``
lines (``maxRecordsPerFile``). Spark's JSON writer omits NULL fields and keeps
``''``, so an absent value stays absent. An interrupted export is resumed by key:
the records whose key is not yet in the folder are appended, so the finished
folder holds each record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_SIZE = 10000


def export_jsonl(df: DataFrame, path: str, batch_size: int = DEFAULT_BATCH_SIZE, mode: str = "append") -> None:
    """Write ``df`` as JSONL parts of at most ``batch_size`` lines under ``path``."""
    (df.write.mode(mode).option("maxRecordsPerFile", batch_size)
     .option("ignoreNullFields", "true").option("compression", "none").json(path))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line written under an export folder (``line``), or none if it does not exist."""
    try:
        return spark.read.text(path).withColumnRenamed("value", "line")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], T.StructType([T.StructField("line", T.StringType())]))
        raise


def exported_keys(lines: DataFrame, key: str) -> DataFrame:
    """Distinct keys already present in written lines."""
    k = F.get_json_object(F.col("line"), f"$.{key}")
    return lines.select(k.alias(key)).filter(F.col(key).isNotNull()).distinct()


def resume_export(records: DataFrame, written: DataFrame, key: str) -> DataFrame:
    """Records whose key does not occur in the written lines - exactly what is left to write."""
    done = exported_keys(written, key)
    return records.join(done, records[key] == done[key], "left_anti")


def export_collection(records: DataFrame, path: str, key: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Export (or finish exporting) one collection; returns the records written by this call.

    The keys already written are read first, so a stopped export restarted on the
    same folder appends only the missing records. A new folder holds none, so nothing is compared.
    """
    written = read_export_lines(records.sparkSession, path)
    todo = records if written.isEmpty() else resume_export(records, written, key)
    export_jsonl(todo, path, batch_size)
    return todo
