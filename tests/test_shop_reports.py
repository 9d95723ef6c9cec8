import datetime as dt
import json

import pytest
from clickgem.operators import marts, reports, staging
from clickgem.plans.inputs import Landed
from clickgem.plans.warehouse import store_staged
from clickgem.sources.landed import read_landed_events

DAY = 1586044800  # 2020-04-05, a Sunday
S = "shopdata/processed/summary/"


def events(spark, *rows):
    """Staged events from dicts of summary fields."""
    lines = [("f", i, json.dumps(r)) for i, r in enumerate(rows)]
    return staging.stg_events(read_landed_events(spark.createDataFrame(lines, "file_name string, line_no long, line string")))


def test_funnel_counts_devices_once_per_step(spark):
    view = {"time_stamp": str(DAY), "store_id": "1", "collection": "view_product_detail"}
    staged = events(
        spark, view | {"device_id": "a"}, view | {"device_id": "a"}, view | {"device_id": "b"}, view | {"device_id": ""}, view,
        view | {"device_id": "c", "collection": "checkout_success"}, view | {"device_id": "d", "collection": "other"},
        {"time_stamp": "x", "collection": "add_to_cart_action", "device_id": "a"})
    assert {tuple(r) for r in reports.product_funnel_by_day(staged).collect()} == {
        (dt.date(2020, 4, 5), "1", 2, 0, 1), (None, None, 0, 1, 0)}


def test_search_terms_share_ranks_and_keep_their_spelling(spark):
    def search(event, term, day=0, store="1"):
        return {"_id": event, "key_search": term, "store_id": store, "time_stamp": str(DAY + day * 86400)}
    staged = events(
        spark, search("1", "ring"), search("1", "ring"), search("2", "ring", 6), search("3", " ring"), search("4", "Ring"),
        search("5", "ring", 7), search("6", ""), search("7", "gold", store=None), {"key_search": "no id"})
    sunday, next_sunday = dt.date(2020, 4, 5), dt.date(2020, 4, 12)
    assert {tuple(r) for r in reports.top_search_terms(staged).collect()} == {
        ("1", sunday, "ring", 2, 1), ("1", sunday, " ring", 1, 2), ("1", sunday, "Ring", 1, 2),
        ("1", next_sunday, "ring", 1, 1), (None, sunday, "gold", 1, 1)}


def test_click_through_by_position(spark):
    click, shown = {"collection": "product_detail_recommendation_clicked"}, {"collection": "listing_page_recommendation_visible"}
    staged = events(
        spark, click | {"_id": "1", "recommendation_clicked_position": "3"}, click | {"_id": "1", "recommendation_clicked_position": "3"},
        click | {"_id": "2", "recommendation_clicked_position": "", "recommendation_product_position": "03"}, click | {"_id": "3"},
        shown | {"_id": "4"}, shown | {"_id": "5"}, shown | {"_id": "5"}, shown | {"_id": "6"}, shown | {"_id": "7"})
    assert {tuple(r) for r in reports.recommendation_click_through(staged).collect()} == {(3, 4, 2, 0.5), (None, 4, 1, 0.25)}
    assert [tuple(r) for r in reports.recommendation_click_through(staged.filter("event_id = '3'")).collect()] == [(None, 0, 1, None)]


def test_unique_fact_has_one_row_per_checkout_line(spark):
    line = {"product_id": "7", "amount": "2", "price": "10.00", "currency": "EUR"}
    sale = {"_id": "e", "collection": "checkout_success", "user_id_db": "0", "ip": "10.0.0.1", "time_stamp": str(DAY)}
    staged = events(
        spark, sale | {"cart_products": [line, line, line | {"product_id": "x", "currency": "?"}]},
        sale | {"cart_products": [line, line, line | {"product_id": "x", "currency": "?"}]},
        {"_id": "empty", "collection": "checkout_success", "user_id_db": None},
        {"_id": "v", "collection": "view", "user_id_db": "0", "email_address": "a@shop.example", "time_stamp": str(DAY + 1)})
    rates = spark.createDataFrame([("EUR", 1.5), ("EUR", 2.0), ("EUR", None)], "currency string, rate_to_usd double")
    places = spark.createDataFrame([("10.0.0.1", "lk")], "ip_address string, location_key string")
    products = spark.createDataFrame([("7", "pk"), ("odd", "no")], "product_id string, product_key string")
    customers = marts.dim_customers_unique(staged)
    guest = customers.filter("customer_id = '0'").first().customer_key
    rows = {(r.event_id, r.product_id, r.price_usd, r.amount, r.date_key, r.customer_key, r.location_key, r.product_key)
            for r in marts.fact_sales_unique(staged, rates, customers, places, products).collect()}
    assert rows == {("e", "7", 20.0, "2", 20200405, guest, "lk", "pk"), ("e", "x", 10.0, "2", 20200405, guest, "lk", None),
                    ("empty", None, None, None, None, None, None, None)}


def test_stored_events_keep_empty_and_missing_types(spark, tmp_path):
    staged = events(spark, {"_id": "1", "collection": ""}, {"_id": "2"}, {"_id": "3", "collection": "view"})
    stored = store_staged(staged, str(tmp_path / "events"))
    assert {(r.event_id, r.collection) for r in stored.collect()} == {("1", ""), ("2", None), ("3", "view")}
    plan = stored.filter("event_folder = 'view'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_folder" in plan


@pytest.mark.parametrize("limit", ["10485760", "-1"])
def test_only_loaded_lines_are_checked(spark, tmp_path, limit):
    root = str(tmp_path)
    now = dt.datetime(2020, 6, 6)
    lines = "file_name string, generation long, line_no long, line string"
    spark.createDataFrame([(0, "b", S + "a.jsonl", 1, now)], "arrival_id long, bucket string, file_name string, generation long, arrived_at timestamp").write.parquet(f"{root}/file_arrivals.parquet")
    # The broken line, made up for the test, is in a generation that was never announced.
    rows = [(S + "a.jsonl", 1, 1, '{"_id": "e"}'), (S + "a.jsonl", 2, 1, '{"_id": ')]
    spark.createDataFrame(rows, lines).write.parquet(f"{root}/landing_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        summary = Landed(spark, root).summary
        assert [r._id for r in summary.collect()] == ["e"] and summary.count() == 1
        assert "StringStartsWith(file_name,shopdata/processed/summary/)" in summary._jdf.queryExecution().executedPlan().toString()
        spark.createDataFrame([(S + "a.jsonl", 1, 2, "[")], lines).write.mode("append").parquet(f"{root}/landing_lines.parquet")
        with pytest.raises(Exception, match="a.jsonl at line 2"):
            Landed(spark, root).summary.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
