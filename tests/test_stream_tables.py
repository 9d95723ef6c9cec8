"""Streamed jobs over tables stored as one file and as folders of files."""

import os
import shutil

import pytest

from clickgem.plans import load
from clickgem.sources.tables import stream_table

STREAMED = ("file_arrivals", "event_docs")


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The same tables, the streamed ones as folders of three files."""
    source, root = f"{data_dir}/sf0.001", tmp_path_factory.mktemp("tables")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") in STREAMED:
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{root}/{name}")
    return str(root)


@pytest.mark.parametrize("job", [load.load_landing_files, load.load_once, load.stream_event_distribution])
def test_same_result_for_a_file_and_a_folder(spark, data_dir, folders, job):
    one, many = (sorted(map(repr, job(spark, root).collect())) for root in (f"{data_dir}/sf0.001", folders))
    assert one and one == many


def test_files_added_later_are_read(spark, data_dir, folders, tmp_path):
    shutil.copytree(f"{folders}/file_arrivals.parquet", f"{tmp_path}/file_arrivals.parquet")

    def read_on():
        query = stream_table(spark, str(tmp_path), "file_arrivals").writeStream.option("checkpointLocation", f"{tmp_path}/state").trigger(
            availableNow=True).start(f"{tmp_path}/read", "parquet")
        query.awaitTermination()
        return spark.read.parquet(f"{tmp_path}/read").count()

    n = spark.read.parquet(f"{tmp_path}/file_arrivals.parquet").count()
    assert read_on() == n
    spark.read.parquet(f"{data_dir}/sf0.001/file_arrivals.parquet").write.mode("append").parquet(f"{tmp_path}/file_arrivals.parquet")
    assert read_on() == 2 * n
