"""Fixed schemas of the landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

from clickgem.functions.options import OPTION_TYPE

# The thirty text fields of the summary record, in table order.
SUMMARY_TEXT_FIELDS = (
    "_id", "store_id", "referrer_url", "user_id_db", "resolution", "ip", "user_agent",
    "device_id", "time_stamp", "local_time", "current_url", "api_version", "collection",
    "email_address", "show_recommendation", "product_id", "collect_id", "cat_id",
    "recommendation", "utm_medium", "utm_source", "viewing_product_id",
    "recommendation_product_id", "key_search", "recommendation_clicked_position",
    "currency", "is_paypal", "price", "order_id", "recommendation_product_position",
)

CART_LINE_FIELDS = ("product_id", "amount", "currency", "price")

CART_LINE_TYPE = T.StructType(
    [T.StructField(n, T.StringType()) for n in CART_LINE_FIELDS]
    + [T.StructField("option", OPTION_TYPE)])
CART_TYPE = T.ArrayType(CART_LINE_TYPE)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in SUMMARY_TEXT_FIELDS]
    + [T.StructField("option", OPTION_TYPE), T.StructField("cart_products", CART_TYPE)])

SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.fieldNames())

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("doc", T.StringType()),
])

LOCATION_FIELDS = ("ip", "country_code", "country_name", "region", "city")

PRODUCT_FIELDS = (
    "product_id", "product_name", "sku", "attribute_set", "type_id", "price", "min_price",
    "max_price", "gold_weight", "product_type", "category", "category_name", "store_code",
    "gender", "catalog_url", "source",
)

# Fields of the product record embedded in a page script, in page order.
EMBEDDED_PRODUCT_FIELDS = (
    "product_id", "name", "sku", "attribute_set", "type_id", "price", "min_price",
    "max_price", "gold_weight", "product_type", "category", "category_name", "store_code",
    "gender",
)
