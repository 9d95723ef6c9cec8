import json

from pyspark.sql import functions as F
from clickgem.operators.normalize import normalize_events
from clickgem.sources.export import export_collection, export_jsonl, read_export_lines, resume_export
from clickgem.sources.raw_events import restore_raw_events
from clickgem.streaming import events


def test_export_resume_writes_each_record_once(spark, odd, tmp_path):
    records = normalize_events(restore_raw_events(spark.read.parquet(f"{odd}/event_docs.parquet")).events).cache()
    path = str(tmp_path / "summary")
    # A stopped run: only some records written, one part written twice.
    first = records.filter(F.col("_id") < "5e9")
    export_jsonl(first, path, 100)
    export_jsonl(first.limit(3), path, 100)
    todo = resume_export(records, read_export_lines(spark, path), "_id")
    assert todo.count() == records.filter(F.col("_id") >= "5e9").count()
    export_collection(records, path, "_id", batch_size=100)
    ids = read_export_lines(spark, path).select(F.get_json_object("line", "$._id").alias("i"))
    assert ids.distinct().count() == records.count()
    assert ids.count() == records.count() + 3
    # Part files respect the batch size and NULL fields are left out.
    per_file = read_export_lines(spark, path).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 100
    one = read_export_lines(spark, path).first().line
    assert '":null' not in one and '"option":' in one and '"cart_products":' in one


def test_stream_normalize_across_batches(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/event_docs.parquet").withColumn("i", F.monotonically_increasing_id())
    middle = docs.approxQuantile("i", [0.5], 0.0)[0]
    src = str(tmp_path / "docs")
    # Three batch files: two halves of the input, then the whole input again as repeats.
    docs.filter(F.col("i") <= middle).drop("i").coalesce(1).write.parquet(f"{src}/b=0")
    docs.filter(F.col("i") > middle).drop("i").coalesce(1).write.parquet(f"{src}/b=1")
    stream = spark.readStream.schema("doc string").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    out = str(tmp_path / "out")
    events.run_normalize_stream(stream, out)
    docs.drop("i").coalesce(1).write.parquet(f"{src}/b=2")
    events.run_normalize_stream(spark.readStream.schema("doc string").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src), out)
    got = events.read_summary(spark, out)
    want = normalize_events(restore_raw_events(docs.drop("i")).events)
    assert got.count() == want.count()
    assert got.select("_id").distinct().count() == got.count()
    assert got.select("_id").subtract(want.select("_id")).count() == 0
    quarantined = events.read_quarantine(spark, out).count()
    assert quarantined == 2 * restore_raw_events(docs.drop("i")).quarantine.count()
