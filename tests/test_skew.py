from pyspark.sql import functions as F

from clickgem.operators.skew import hot_keys, salted_left_join
from clickgem.plans.warehouse import store_staged


def test_salted_join_equals_plain_join(spark):
    # A hot key "g" with most left rows and several right rows; a NULL key; an unmatched key.
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 10 < 8, F.lit("g")).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    right = spark.createDataFrame([("g", 1), ("g", 2), ("g", 3), ("k1", 4), ("k2", 5), (None, 6)], "key string, r int")
    hot = hot_keys(left, ["key", "v"], rows=150)
    assert hot == {"key": {"g": 11, None: 2}, "v": {}}
    plain = left.join(right, "key", "left")
    salted = salted_left_join(left, right, "key", hot["key"])
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert salted.count() == 1600 * 3 + 200 + 200


def test_salts_follow_the_size_of_a_key(spark):
    # Whatever its share, a key's rows are split into parts of about the given size.
    for n in (1000, 20_000):
        left = spark.range(n).select((F.col("id") % 2).alias("key"), F.col("id").alias("v"))
        assert hot_keys(left, ["key"], rows=500)["key"] == ({} if n == 1000 else {"0": 20, "1": 20})


def test_salted_join_without_hot_keys_is_plain(spark):
    left = spark.createDataFrame([(str(i),) for i in range(200)], "key string")
    right = spark.createDataFrame([("1", 1)], "key string, r int")
    out = salted_left_join(left, right, "key", hot_keys(left, ["key"])["key"])
    assert out.count() == 200 and out.filter("r = 1").count() == 1


def test_files_of_stored_events_follow_size_not_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select(
        F.col("id").alias("event_id"), F.when(F.col("id") % 4 > 0, "view").otherwise("cart").alias("collection"))
    stored = store_staged(rows, str(tmp_path / "events"))
    assert stored.groupBy("event_folder").count().collect() and stored.count() == 4000
    assert len(list((tmp_path / "events").glob("event_folder=*/*.parquet"))) == 2
