import os

from clickgem.plans import warehouse
from clickgem.streaming import landing


def test_publish_star_tables_and_views(spark, odd, tmp_path):
    out = warehouse.publish_star_to(spark, odd, str(tmp_path / "star"))
    rows = {r.model: (r.kind, r.row_count) for r in out.collect()}
    assert set(rows) == set(warehouse.PUBLISHED_TABLES) | set(warehouse.PUBLISHED_VIEWS)
    assert all(rows[t][0] == "table" for t in warehouse.PUBLISHED_TABLES)
    assert all(spark.catalog.tableExists(v) for v in warehouse.PUBLISHED_VIEWS)
    assert rows["fact_sales_order"][1] == warehouse.fact_sales_order(spark, odd).count()
    assert rows["dim_customers"][1] == warehouse.dim_customers(spark, odd).count()
    assert rows["stg_options"][1] == warehouse.stg_options(spark, odd).count()


def _write_bucket(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_bucket_streams_load_each_file_once(spark, tmp_path):
    bucket, out = str(tmp_path / "bucket"), str(tmp_path / "out")
    p = "shopdata/processed/"
    _write_bucket(bucket, {
        p + "summary/s0.jsonl": ['{"_id": "a"}', '{"_id": "b"}'],
        p + "summary/_SUCCESS": [""],
        p + "summary/notes.txt": ["not json"],
        p + "ip_locations/l0.jsonl": ['{"ip": "10.0.0.1"}'],
        "shopdata/scratch/summary/s0.jsonl": ['{"_id": "x"}'],
    })
    tables = landing.load_bucket_once(landing.bucket_stream(spark, bucket), out)
    rows = spark.read.parquet(tables)
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    assert counts == {"summary": 2, "ip_locations": 1}
    # A rewritten export and a new export arrive; only the new file is loaded.
    _write_bucket(bucket, {p + "summary/s0.jsonl": ['{"_id": "z"}'], p + "summary/s1.jsonl": ['{"_id": "c"}']})
    tables = landing.load_bucket_once(landing.bucket_stream(spark, bucket), out)
    summary = spark.read.parquet(tables).filter("table_name = 'summary'")
    assert sorted(r.line for r in summary.collect()) == ['{"_id": "a"}', '{"_id": "b"}', '{"_id": "c"}']
    assert {r.file_name for r in summary.collect()} == {p + "summary/s0.jsonl", p + "summary/s1.jsonl"}
