"""Intermediate tables of one run, kept in the folder that all executors share."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickgem.session import run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_cleanup(spark: SparkSession):
    """Let each query inside drop its shuffle files when it ends."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


class Workspace:
    """Stores DataFrames as Parquet tables, so that a lost executor never costs a recomputation."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.made = spark, run_folder(spark, job), {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it read back."""
        path = f"{self.root}/{name}"
        with shuffle_cleanup(self.spark):
            df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
