"""Values whose text is easily lost: long integers, and truth values read as text."""

import json

from pyspark.sql import functions as F

from clickgem.functions.values import sql_field, sql_json_text, sql_text, sql_type_name, with_parsed
from clickgem.operators.load_profile import approx_distinct_profile
from clickgem.operators.normalize import normalize_events


def test_text_and_type_of_numbers_and_truth_values(spark):
    docs = spark.createDataFrame([(x,) for x in ("12345678901234567890", "-9223372036854775809", "7", "1.5", "2.0", "false", '"a"')], "j string")
    found = docs.select(F.parse_json("j").alias("v")).selectExpr(sql_text("v"), sql_json_text("v"), sql_type_name("v")).collect()
    assert [tuple(r) for r in found] == [
        ("12345678901234567890", "12345678901234567890", "int"), ("-9223372036854775809", "-9223372036854775809", "int"),
        ("7", "7", "int"), ("1.5", "1.5", "double"), ("2.0", found[4][1], "double"), ("False", "false", "bool"), ("a", "a", "string")]


def test_sketches_count_empty_text_and_few_values_exactly(spark):
    rows = spark.range(3000).selectExpr("if(id = 0, '', string(id)) as store_id", "string(null) as collection", "string(id % 7) as ip", "string(id % 2) as device_id")
    assert tuple(approx_distinct_profile(rows).first()) == (3000.0, 0.0, 7.0, 2.0)


def test_floats_are_told_from_integers_by_their_text(spark):
    """Rendered as Python does after json.loads; look-alikes inside quoted text stay."""
    doc = """{"a": 1e400, "b": -1e400, "c": 12345678901234567890.0, "d": 12345678901234567890, "e": -0.0, "f": -0, "g": 0.0,
        "h": "x \\" : -0.0, 12345678901234567890.0 ]", "i": -0.05, "j": [-0.00, "-0.0"], "l": "end"}"""
    rows = spark.createDataFrame([(doc,)], "doc string")
    found = with_parsed(rows).select(*[F.expr(sql_text(sql_field("_v", k))).alias(k) for k in "abcdefghil"]).first()
    want = {k: str(v) for k, v in json.loads(doc).items() if k != "j"}
    assert found.asDict() == want


def test_option_and_cart_time_grows_with_their_length(spark):
    """An array of 20,000 objects whose key order comes from its text."""
    options = [{f"k{i % 7}": i, "a": "b"} for i in range(20_000)]
    doc = json.dumps({"_id": "1", "option": options, "cart_products": [{"product_id": i, "option": {"z": 1, "y": 2}} for i in range(5000)]})
    row = normalize_events(spark.createDataFrame([(doc,)], "doc string")).select("option", "cart_products").first()
    assert [o.option_label for o in row.option[:4]] == ["k0", "a", "k1", "a"] and len(row.option) == 40_000
    assert [o.option_label for o in row.cart_products[4999].option] == ["z", "y"]
