import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickgem.sources.landed import read_landed_events, read_landed_inferred
from clickgem.streaming import landing

ARRIVAL_COLS = "arrival_id bigint, bucket string, file_name string, generation bigint, arrived_at timestamp"
LINE_COLS = "file_name string, generation bigint, line_no bigint, line string"
S = "shopdata/processed/summary/"
L = "shopdata/processed/ip_locations/"


def _t(h):
    return dt.datetime(2020, 6, 6, 0, 0, 0) + dt.timedelta(hours=h)


def _fixture(spark):
    notices = [
        (0, "b", S + "p0.jsonl", 1, _t(0)), (1, "b", S + "p0.jsonl", 1, _t(5)),
        (2, "b", S + "p1.jsonl", 1, _t(1)), (3, "b", S + "p1.jsonl", 2, _t(30)),
        (4, "b", L + "l0.jsonl", 1, _t(2)), (5, "b", S + "_SUCCESS", 1, _t(3)),
        (6, "b", S + "notes.txt", 1, _t(3)), (7, "b", "shopdata/scratch/summary/p0.jsonl", 1, _t(4)),
        (8, "b", S + "p2.jsonl", 2, _t(6)), (9, "b", S + "p2.jsonl", 1, _t(6)),
    ]
    lines = [
        (S + "p0.jsonl", 1, 1, '{"_id": "a", "collection": "x"}'),
        (S + "p0.jsonl", 1, 2, '{"_id": "b", "collection": "y"}'),
        (S + "p1.jsonl", 1, 1, '{"_id": "b", "collection": "y"}'),
        (S + "p1.jsonl", 2, 1, '{"_id": "z", "collection": "y"}'),
        (L + "l0.jsonl", 1, 1, '{"ip": "10.0.0.1", "country_code": "AA"}'),
        (S + "_SUCCESS", 1, 1, ""), (S + "notes.txt", 1, 1, "not json"),
        ("shopdata/scratch/summary/p0.jsonl", 1, 1, '{"_id": "q"}'),
        (S + "p2.jsonl", 1, 1, '{"_id": "g1"}'), (S + "p2.jsonl", 2, 1, '{"_id": "g2"}'),
    ]
    return spark.createDataFrame(notices, ARRIVAL_COLS), spark.createDataFrame(lines, LINE_COLS)


EXPECTED_LINES = sorted([
    ("summary", S + "p0.jsonl", 1), ("summary", S + "p0.jsonl", 2), ("summary", S + "p1.jsonl", 1),
    ("ip_locations", L + "l0.jsonl", 1), ("summary", S + "p2.jsonl", 1)])


def test_routing(spark):
    arrivals, _ = _fixture(spark)
    got = {r.file_name: (r.table_name, r.schema_mode, r.notices) for r in landing.route_landing_files(arrivals).collect()}
    assert got[S + "p0.jsonl"] == ("summary", "fixed", 2)
    assert got[L + "l0.jsonl"] == ("ip_locations", "inferred", 1)
    for ignored in [S + "_SUCCESS", S + "notes.txt", "shopdata/scratch/summary/p0.jsonl"]:
        assert got[ignored] == (None, None, 1)


def test_batch_load_once(spark):
    arrivals, lines = _fixture(spark)
    got = sorted((r.table_name, r.file_name, r.line_no) for r in landing.loaded_lines(arrivals, lines).collect())
    assert got == EXPECTED_LINES
    once = {r.file_name: (r.generation, r.notices, r.lines_loaded) for r in landing.load_once(arrivals, lines).collect()}
    assert once[S + "p1.jsonl"] == (1, 2, 1)
    assert once[S + "p2.jsonl"] == (1, 2, 1)


def _write_batches(spark, arrivals, folder, splits):
    """Write the notices, in arrival order, as one Parquet file per batch."""
    rows = sorted(arrivals.collect(), key=lambda r: (r.arrived_at, r.arrival_id))
    start = 0
    for i, size in enumerate(splits):
        spark.createDataFrame(rows[start:start + size], ARRIVAL_COLS).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
        start += size
    assert start == len(rows)


def _stream(spark, folder):
    return (spark.readStream.schema(ARRIVAL_COLS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.mark.parametrize("splits", [[10], [1] * 10, [3, 3, 4]])
def test_stream_is_exactly_once_for_any_batching(spark, tmp_path, splits):
    arrivals, lines = _fixture(spark)
    _write_batches(spark, arrivals, str(tmp_path / "notices"), splits)
    loader = landing.run_landing_stream(_stream(spark, str(tmp_path / "notices")), lines, str(tmp_path / "out"))
    rows = loader.read_loaded(spark).collect()
    assert sorted((r.table_name, r.file_name, r.line_no) for r in rows) == EXPECTED_LINES
    # Two generations were announced at the same time; the lower one counts.
    assert [r.line for r in rows if r.file_name == S + "p2.jsonl"] == ['{"_id": "g1"}']


def test_restart_and_replay_add_nothing(spark, tmp_path):
    arrivals, lines = _fixture(spark)
    notices = str(tmp_path / "notices")
    _write_batches(spark, arrivals, notices, [4, 6])
    out = str(tmp_path / "out")
    landing.run_landing_stream(_stream(spark, notices), lines, out)
    # The same notices delivered again later, in a new file.
    replay = arrivals.withColumn("arrival_id", F.col("arrival_id") + 100)
    replay.coalesce(1).write.parquet(f"{notices}/batch=999")
    loader = landing.run_landing_stream(_stream(spark, notices), lines, out)
    got = sorted((r.table_name, r.file_name, r.line_no) for r in loader.read_loaded(spark).collect())
    assert got == EXPECTED_LINES
    # A replayed batch id finds its ledger entry and writes nothing.
    before = loader.read_loaded(spark).count()
    loader(replay, 0)
    assert loader.read_loaded(spark).count() == before


def test_running_event_counts(spark, tmp_path):
    arrivals, lines = _fixture(spark)
    notices = str(tmp_path / "notices")
    _write_batches(spark, arrivals, notices, [2, 8])
    loader = landing.run_landing_stream(_stream(spark, notices), lines, str(tmp_path / "out"))
    counts = landing.running_event_counts(loader, spark, str(tmp_path / "counts"))
    assert {r.collection: r.event_count for r in counts.collect()} == {None: 1, "x": 1, "y": 2}
    # More notices arrive; the loader and the counts pick up only the new commits.
    arrivals.filter("arrival_id = 2").withColumn("file_name", F.lit(S + "p9.jsonl")).coalesce(1).write.parquet(
        f"{notices}/batch=500")
    more = lines.filter(F.col("file_name") == S + "p0.jsonl").withColumn("file_name", F.lit(S + "p9.jsonl"))
    loader = landing.run_landing_stream(_stream(spark, notices), lines.unionByName(more), str(tmp_path / "out"))
    counts = landing.running_event_counts(loader, spark, str(tmp_path / "counts"))
    assert {r.collection: r.event_count for r in counts.collect()} == {None: 1, "x": 2, "y": 3}


SUMMARY_LINE = {"_id": "e1", "time_stamp": "1586044800", "collection": "checkout_success", "unknown": "k",
                "option": [{"option_label": "a", "option_id": "", "value_label": "v", "value_id": ""}],
                "cart_products": [{"product_id": "11", "amount": "2", "price": " 1,00", "currency": "EUR"}]}


def test_fixed_schema_reader(spark):
    lines = spark.createDataFrame([("f", 1, json.dumps(SUMMARY_LINE)), ("f", 2, '{"_id": "e2"}')],
                                  "file_name string, line_no bigint, line string")
    rows = {r._id: r for r in read_landed_events(lines).collect()}
    assert rows["e1"].cart_products[0].price == " 1,00"
    assert rows["e1"].cart_products[0].option == []
    assert rows["e2"].option == [] and rows["e2"].cart_products == [] and rows["e2"].store_id is None
    assert "unknown" not in read_landed_events(lines).columns


def test_fixed_schema_reader_fails_on_corrupt_line_naming_file(spark):
    lines = spark.createDataFrame([("good.jsonl", 1, '{"_id": "e1"}'), ("bad.jsonl", 7, '{"_id": ')],
                                  "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="bad.jsonl"):
        read_landed_events(lines).collect()


def test_inferred_reader(spark):
    rows = [json.dumps(r) for r in [
        {"product_id": "10", "price": "1.5", "category": "3", "name": "a", "gold_weight": ""},
        {"product_id": 11, "price": 2, "category": "-4", "name": "b", "gold_weight": "2.5", "extra": "x"},
        {"product_id": "12", "price": None, "name": "007"}]]
    lines = spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "file_name string, line_no bigint, line string")
    df = read_landed_inferred(lines, ("product_id", "name", "price", "category", "gold_weight"))
    types = dict(df.dtypes)
    assert types == {"product_id": "bigint", "name": "string", "price": "double", "category": "bigint",
                     "gold_weight": "string", "extra": "string"}
    assert df.columns[:5] == ["product_id", "name", "price", "category", "gold_weight"]
    got = {r.product_id: r for r in df.collect()}
    assert got[12].name == "007" and got[12].price is None and got[11].category == -4 and got[10].price == 1.5
