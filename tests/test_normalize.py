import json

import pytest
from clickgem.operators import normalize
from clickgem.sources.raw_events import restore_counts, restore_raw_events
from tests import model


def _raw(spark, docs):
    return restore_raw_events(spark.createDataFrame([(d,) for d in docs], "doc string")).events


def _rows_to_model(row):
    d = row.asDict(recursive=True)
    d["option"] = [tuple(o[k] for k in ("option_label", "option_id", "value_label", "value_id")) for o in d["option"]]
    d["cart_products"] = [
        (c["product_id"], c["amount"], c["currency"], c["price"],
         [tuple(o[k] for k in ("option_label", "option_id", "value_label", "value_id")) for o in c["option"]])
        for c in d["cart_products"]]
    return d


def _model_row(doc):
    m = model.summary(doc)
    m["cart_products"] = [(*c[:4], c[4]) for c in m["cart_products"]]
    return m


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_normalize_matches_python_model(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/event_docs.parquet")
    raw = restore_raw_events(docs).events
    got = {r["_id"]: _rows_to_model(r) for r in normalize.normalize_events(raw).collect()}
    kept = {r["event_id"]: r["doc"] for r in raw.select("event_id", "doc").collect()}
    assert set(got) == set(kept)
    mismatches = []
    for eid, doc in kept.items():
        want = _model_row(doc)
        have = got[eid]
        for k, v in want.items():
            if k in ("option", "cart_products"):
                same = v == have[k]
            else:
                same = v == have[k] or (v is not None and v.startswith(("{", "[")) and json.loads(v) == json.loads(have[k]))
            if not same:
                mismatches.append((eid, k, v, have[k]))
    assert mismatches == []


def test_restore_law_and_quarantine(spark, odd):
    docs = spark.read.parquet(f"{odd}/event_docs.parquet")
    counts = restore_counts(docs).first()
    assert counts.restored + counts.quarantined + counts.repeats == counts.input_lines
    lines = [r.doc for r in docs.collect()]
    readable = [d for d in lines if model.readable(d)]
    ids = {model.event_id(json.loads(d)) for d in readable}
    assert counts.restored == len(ids)
    assert counts.quarantined == len(lines) - len(readable)
    restored = restore_raw_events(docs)
    assert restored.events.count() == len(ids)
    assert restored.quarantine.count() == counts.quarantined


def test_restore_rejects_each_kind_of_bad_line(spark):
    # Made-up lines: valid, empty, broken, not an object, no id, and a verbatim repeat.
    docs = ['{"_id": {"$oid": "a1"}, "time_stamp": 5, "collection": "x"}', "", "{\"_id\": 1",
            "[1, 2]", '{"time_stamp": 1}', '{"_id": {"$oid": "a1"}, "time_stamp": 5, "collection": "x"}',
            '{"_id": "plain", "time_stamp": 5.5, "collection": 3}']
    r = restore_raw_events(spark.createDataFrame([(d,) for d in docs], "doc string"))
    rows = {x.event_id: x for x in r.events.collect()}
    assert set(rows) == {"a1", "plain"}
    assert rows["a1"].time_stamp == 5 and rows["a1"].collection == "x"
    assert rows["plain"].time_stamp is None and rows["plain"].collection is None
    reasons = sorted(x.reject_reason for x in r.quarantine.collect())
    assert reasons == ["empty", "invalid_json", "missing_id", "not_an_object"]


def test_value_rendering(spark):
    doc = json.dumps({"_id": "e1", "store_id": False, "ip": None, "order_id": 501.0, "price": 12345678.0,
                      "currency": 7, "key_search": "false", "utm_source": 1.5e-5, "utm_medium": 1e16,
                      "cat_id": {"b": 1, "a": [1, "x"]}, "collect_id": 15.56})
    r = normalize.normalize_events(_raw(spark, [doc])).first()
    assert r.store_id == "False"
    assert r.ip == ""
    assert r.order_id == "501.0"
    assert r.price == "12345678.0"
    assert r.currency == "7"
    assert r.key_search == "false"
    assert r.utm_source == str(1.5e-5)
    assert r.utm_medium == str(1e16)
    assert json.loads(r.cat_id) == {"b": 1, "a": [1, "x"]}
    assert r.collect_id == "15.56"
    assert r.device_id is None


OPTION_CASES = [
    (None, []), ([], []), ({}, []), ("", []), ("gold", []), (5, []), (False, []), (0, []),
    ([{"option_label": "alloy", "option_id": 3, "value_id": None, "x": 1}], [("alloy", "3", "", "")]),
    ({"stone": "ruby", "alloy": None}, [("stone", "", "ruby", ""), ("alloy", "", "", "")]),
    ({"option_label": "alloy"}, [("option_label", "", "alloy", "")]),
    ([{"size": 52}, "gift", None, {}], [("size", "", "52", ""), ("gift", "", "", ""), ("", "", "", "")]),
    ([{"z": True, "a": 1.5}], [("z", "", "True", ""), ("a", "", "1.5", "")]),
]


@pytest.mark.parametrize("value,expected", OPTION_CASES)
def test_option_shapes(spark, value, expected):
    doc = json.dumps({"_id": "e1", "option": value})
    r = normalize.normalize_options(_raw(spark, [doc])).first()
    assert [tuple(o) for o in r.option] == expected


def test_absent_option_is_empty(spark):
    r = normalize.normalize_options(_raw(spark, ['{"_id": "e1"}'])).first()
    assert r.option == []


def test_cart_shapes(spark):
    docs = [
        json.dumps({"_id": "obj", "cart_products": {"product_id": 11, "amount": 2, "price": "1.234,50",
                                                     "currency": "EUR", "option": {"alloy": "gold"}}}),
        json.dumps({"_id": "arr", "cart_products": [
            {"product_id": "7", "amount": 1, "price": "5.00", "currency": "USD"},
            {"product_id": "7", "amount": 1, "price": "5.00", "currency": "USD"},
            {"amount": None, "option": [{"option_label": "size", "value_label": 52}]}]}),
        json.dumps({"_id": "none", "cart_products": None}),
        json.dumps({"_id": "missing"}),
    ]
    got = {r.event_id: r.cart_products for r in normalize.normalize_cart(_raw(spark, docs)).collect()}
    assert [tuple(l[:4]) for l in got["obj"]] == [("11", "2", "EUR", "1.234,50")]
    assert [tuple(o) for o in got["obj"][0].option] == [("alloy", "", "gold", "")]
    assert len(got["arr"]) == 3
    assert got["arr"][0] == got["arr"][1]
    assert got["arr"][0].option == []
    assert (got["arr"][2].product_id, got["arr"][2].amount) == (None, "")
    assert [tuple(o) for o in got["arr"][2].option] == [("size", "", "52", "")]
    assert got["none"] == [] and got["missing"] == []


def test_stringify_values_keeps_absent_null_false_apart(spark):
    doc = json.dumps({"_id": "e1", "a": False, "b": None, "c": "false", "d": 7, "option": [], "cart_products": []})
    rows = {r.field: r.value for r in normalize.stringify_values(_raw(spark, [doc])).collect()}
    assert rows == {"a": "False", "b": "", "c": "false", "d": "7"}


def test_normalize_has_no_python_udf(spark):
    raw = _raw(spark, ['{"_id": "e1"}'])
    plan = normalize.normalize_events(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projected_restore_keeps_the_same_document(spark):
    from clickgem.sources.raw_events import collection_column, restore_projected

    # Made-up documents: two differing documents share id "d", and "r" repeats verbatim.
    docs = ['{"_id": "d", "collection": "a", "ip": "1"}', '{"_id": "d", "collection": "b", "ip": "2"}',
            '{"_id": "r", "collection": "c"}', '{"_id": "r", "collection": "c"}', 'broken']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    full = {r.event_id: r.collection for r in restore_raw_events(df).events.collect()}
    projected = {r.event_id: r.collection for r in restore_projected(
        df, lambda v, doc: [collection_column(v).alias("collection")]).collect()}
    assert projected == full
    assert set(full) == {"d", "r"}


def test_projected_restore_shuffles_no_documents(spark):
    from clickgem.sources.raw_events import collection_column, restore_projected

    df = spark.createDataFrame([('{"_id": "x", "collection": "a"}',)], "doc string")
    out = restore_projected(df, lambda v, doc: [collection_column(v).alias("collection")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    exchange_lines = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchange_lines and all("doc" not in line for line in exchange_lines)
    partial = [line for line in plan.splitlines() if "partial_min_by" in line]
    assert partial and all("doc#" not in line.split("functions=")[1] for line in partial)


def test_jsonl_dump_reader(spark, tmp_path):
    from clickgem.sources.raw_events import read_raw_lines

    # A made-up two-line dump with one repeat and one broken line.
    path = tmp_path / "dump.jsonl"
    path.write_text('{"_id": {"$oid": "a"}, "collection": "x"}\n{"_id": {"$oid": "a"}, "collection": "x"}\n{oops\n')
    restored = restore_raw_events(read_raw_lines(spark, str(path)))
    assert [r.event_id for r in restored.events.collect()] == ["a"]
    assert restored.quarantine.count() == 1
