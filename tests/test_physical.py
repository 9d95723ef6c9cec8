"""Physical-plan checks: partition pruning and joins without a shuffle where the stored layout allows them."""

from pyspark.sql import functions as F

from clickgem.plans import ingest
from clickgem.plans.inputs import Landed
from clickgem.sources.tables import broadcast_if_small, materialize, materialize_by_key
from clickgem.operators import staging


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_summary_prunes_to_its_table_folder(spark, sf001):
    plan = _plan(Landed(spark, sf001).summary)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("StringStartsWith(file_name,shopdata/processed/summary/)" in s for s in scans)


def test_checkout_filter_prunes_staged_events(spark, sf001, tmp_path):
    staged = materialize(staging.stg_events(Landed(spark, sf001).summary), str(tmp_path / "stg"), ["collection"])
    plan = _plan(staged.filter(F.col("collection") == "checkout_success").select("event_id"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("PartitionFilters" in s and "checkout_success" in s for s in scans)
    assert all("ReadSchema: struct<event_id:string>" in s for s in scans)


def test_broadcasts_follow_the_estimated_size(spark):
    rows = spark.range(1000)
    assert "broadcast" in broadcast_if_small(rows)._jdf.queryExecution().logical().toString()
    assert broadcast_if_small(rows, max_bytes=10) is rows


def test_documents_are_sorted_once_and_after_their_shuffle(spark, sf001):
    steps = [line.split("- ")[-1] for line in _plan(ingest.normalize_events(spark, sf001)).splitlines()]
    assert [s.split()[0] for s in steps if s.startswith(("Sort ", "Exchange "))] == ["Sort", "Exchange"]


def test_rows_stored_by_key_are_joined_where_they_lie(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), i) for i in range(50)] + [("7", 7), (None, 0)], "k string, n long")
    stored = materialize_by_key(rows, str(tmp_path / "stored"), "k")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]
    left = stored.join(rows.filter("n < 20").select("k").hint("merge"), "k", "left_anti")
    assert _plan(left).count("Exchange ") == 1
    assert left.count() == 31
