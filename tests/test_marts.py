import hashlib

from pyspark.sql import functions as F

from clickgem.functions.options import OPTION_TYPE
from clickgem.operators import marts, reports, staging
from clickgem.schemas import CART_TYPE

EV = ("event_id string, customer_id string, email_address string, collection string, time_stamp string, "
      "ip_address string, store_id string, order_id string, is_paypal string, device_id string, "
      "user_agent string, resolution string")


def _staged(spark, rows):
    df = spark.createDataFrame(rows, EV)
    return df.withColumn("option", F.array().cast(OPTION_TYPE)).withColumn("cart_products", F.array().cast(CART_TYPE))


def _cart(spark, rows):
    return spark.createDataFrame(rows, "event_id string, store_id string, order_id string, product_id string, "
                                       "amount string, price string, currency string")


def _key(*parts):
    return hashlib.md5("-".join(p if p is not None else "_dbt_utils_surrogate_key_null_" for p in parts).encode()).hexdigest()


def test_fact_fan_out_and_empty_cart(spark):
    staged = _staged(spark, [
        ("e1", "7", "u7@example.com", "checkout_success", "1586044800", "10.0.0.1", "3", "501.0", None, "d", "a", "r"),
        ("e2", "7", "u7b@example.com", "view_listing_page", "1586044801", "10.0.0.1", "3", None, None, "d", "a", "r"),
        ("e3", "8", "", "checkout_success", "1586131200", "10.0.0.9", "3", "502", None, "d", "a", "r"),
    ])
    lines = _cart(spark, [("e1", "3", "501.0", "11", "2", "1.234,50", "EUR"),
                          ("e1", "3", "501.0", "12x", "1", "10.00", "XXX")])
    rates = spark.createDataFrame([("EUR", 1.25), ("USD", 1.0)], "currency string, rate_to_usd double")
    usd = staging.cart_prices_usd(staging.parse_prices(lines), rates)
    locs = spark.createDataFrame([("10.0.0.1", "AA", "A", "r", "c")],
                                 "ip_address string, country_code string, country_name string, region_name string, city_name string")
    prods = spark.createDataFrame([(11, "Ring")], "product_id bigint, product_name string").select(
        F.col("product_id"), F.lit(None).cast("string").alias("product_sku"), "product_name",
        *[F.lit(None).cast(t).alias(c) for c, t in [("product_type", "string"), ("attribute_set_name", "string"),
          ("base_price", "double"), ("min_price", "double"), ("max_price", "double"), ("gold_weight", "string"),
          ("gender", "string"), ("category_id", "bigint"), ("category_name", "string"), ("catalog_url", "string")]])
    fact = marts.fact_sales_order(staged, usd, marts.dim_customers(staged), marts.dim_date(staged),
                                  marts.dim_locations(locs), marts.dim_products(prods))
    rows = fact.collect()
    assert fact.columns == list(marts.FACT_COLUMNS)
    e1 = [r for r in rows if r.event_id == "e1"]
    assert len(e1) == 4  # two lines times two emails of customer 7
    line11 = [r for r in e1 if r.product_id == "11"]
    assert {r.customer_key for r in line11} == {_key("7", "u7@example.com"), _key("7", "u7b@example.com")}
    assert all(r.price_usd == 1543.125 and r.amount == "2" and r.date_key == 20200405 for r in line11)
    assert all(r.product_key == _key("11", "Ring") and r.location_key == _key("10.0.0.1") for r in line11)
    assert all(r.product_key is None and r.price_usd == 10.0 for r in e1 if r.product_id == "12x")
    e3 = [r for r in rows if r.event_id == "e3"]
    assert len(e3) == 1 and e3[0].product_id is None and e3[0].price_usd is None and e3[0].location_key is None
    assert e3[0].customer_key == _key("8", "") and e3[0].date_key == 20200406


def test_cart_lines_collapse_and_rates_fan_out(spark):
    staged = _staged(spark, [("e1", "7", "", "checkout_success", "1", "", "3", "5", None, "d", "a", "r")])
    line = F.struct(F.lit("11").alias("product_id"), F.lit("1").alias("amount"), F.lit("EUR").alias("currency"),
                    F.lit("2.00").alias("price"))
    opt = lambda v: F.array(F.struct(F.lit("l").alias("option_label"), F.lit("").alias("option_id"),
                                     F.lit(v).alias("value_label"), F.lit("").alias("value_id")))
    staged = staged.withColumn("cart_products", F.array(
        F.struct(*[line[c].alias(c) for c in ("product_id", "amount", "currency", "price")], opt("a").alias("option")),
        F.struct(*[line[c].alias(c) for c in ("product_id", "amount", "currency", "price")], opt("b").alias("option"))))
    lines = staging.stg_cart_products(staged.unionByName(staged))
    assert lines.count() == 1
    rates = spark.createDataFrame([("EUR", 1.5), ("EUR", 1.5), ("eur", 9.0)], "currency string, rate_to_usd double")
    usd = staging.cart_prices_usd(staging.parse_prices(lines), rates).collect()
    assert [r.price_usd for r in usd] == [3.0, 3.0]


def test_unique_dimensions(spark):
    staged = _staged(spark, [
        ("e1", "7", "old@x", "v", "100", None, None, None, None, None, None, None),
        ("e2", "7", "new@x", "v", "99", None, None, None, None, None, None, None),
        ("e3", "7", "mid@x", "v", "1000", None, None, None, None, None, None, None),
        ("e4", None, "n@x", "v", "5", None, None, None, None, None, None, None),
    ])
    got = {r.customer_id: r for r in marts.dim_customers_unique(staged).collect()}
    assert got["7"].email_address == "mid@x"
    assert (got["7"].first_seen_at, got["7"].last_seen_at) == ("100", "99")
    assert got[None].customer_key == _key(None)
    locs = spark.createDataFrame([("1", "A", "a", "r", "c"), ("1", "B", "b", "s", "d"), (None, "C", "c", "t", "e")],
                                 "ip_address string, country_code string, country_name string, region_name string, city_name string")
    u = marts.dim_locations_unique(locs).collect()
    assert len(u) == 1 and (u[0].country_code, u[0].country_name) in {("A", "a"), ("B", "b")}
    assert marts.dim_locations(locs).filter(F.col("ip_address") == "1").select("location_key").distinct().count() == 1


def test_date_spine_fills_gaps(spark):
    staged = _staged(spark, [("e1", "1", "", "v", "1586044800", None, None, None, None, None, None, None),
                             ("e2", "1", "", "v", "1586390400", None, None, None, None, None, None, None),
                             ("e3", "1", "", "v", "bad", None, None, None, None, None, None, None)])
    assert marts.dim_date(staged).count() == 2
    spine = marts.date_spine(staged).orderBy("date_key").collect()
    assert [r.date_key for r in spine] == [20200405, 20200406, 20200407, 20200408, 20200409]


def test_quality_checks_and_reports(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    rows = {r.check: (r.failures, r.passed) for r in reports.key_checks(df, "m", "k").collect()}
    assert rows == {"unique": (1, False), "not_null": (1, False)}
    fact = spark.createDataFrame(
        [("p1", 5.0), ("p1", None), ("p2", 7.0), ("p3", None), (None, 100.0)] + [(f"q{i}", 1.0) for i in range(12)],
        "product_id string, price_usd double")
    top = reports.product_sales_ranking(fact).collect()
    assert [r.product_id for r in top[:2]] == ["p2", "p1"] and len(top) == 10
    assert [r.rank for r in top] == list(range(1, 11))
    assert (top[1].revenue_usd, top[1].fact_lines) == (5.0, 2)
