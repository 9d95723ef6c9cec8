"""Staging models over the landed raw tables, and the cart-line price models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgem.functions.calendar import epoch_text_time
from clickgem.functions.prices import parse_price
from clickgem.sources.tables import broadcast_if_small
from clickgem.operators.load_profile import LANDED_PRODUCTS_SQL_CTE
from clickgem.streaming.landing import LOADED_LINES_SQL

STG_EVENT_COLUMNS = (
    ("_id", "event_id"), ("store_id", None), ("user_id_db", "customer_id"), ("device_id", None),
    ("order_id", None), ("product_id", None), ("collect_id", None), ("collection", None),
    ("cat_id", "category_id"), ("ip", "ip_address"), ("referrer_url", None), ("resolution", None),
    ("user_agent", None), ("time_stamp", None), ("local_time", None), ("current_url", None),
    ("api_version", None), ("email_address", None), ("utm_medium", None), ("utm_source", None),
    ("viewing_product_id", None), ("key_search", None), ("recommendation", None),
    ("show_recommendation", None), ("recommendation_product_id", None),
    ("recommendation_clicked_position", None), ("recommendation_product_position", None),
    ("currency", None), ("is_paypal", None), ("price", None), ("option", None),
    ("cart_products", None),
)
STG_PRODUCT_COLUMNS = (
    ("product_id", None), ("product_name", None), ("sku", "product_sku"),
    ("type_id", "product_type_id"), ("attribute_set", "attribute_set_name"),
    ("price", "base_price"), ("min_price", None), ("max_price", None), ("gold_weight", None),
    ("product_type", None), ("category", "category_id"), ("category_name", None),
    ("store_code", None), ("gender", None), ("catalog_url", None),
)
CART_LINE_KEY = ("event_id", "store_id", "order_id", "product_id", "amount", "price", "currency")


def _rename(df: DataFrame, spec) -> DataFrame:
    return df.select(*[F.col(src).alias(dst or src) for src, dst in spec])


def stg_events(summary: DataFrame) -> DataFrame:
    """All 32 summary columns; four renamed, nothing cast."""
    return _rename(summary, STG_EVENT_COLUMNS)


def stg_events_typed(staged: DataFrame) -> DataFrame:
    """Staged events plus ``event_at``: integer-text epoch seconds as a UTC timestamp."""
    return staged.withColumn("event_at", epoch_text_time(F.col("time_stamp")))


def stg_locations(locations: DataFrame) -> DataFrame:
    return locations.select(
        F.col("ip").alias("ip_address"), "country_code", "country_name",
        F.col("region").alias("region_name"), F.col("city").alias("city_name"))


def stg_products(products: DataFrame) -> DataFrame:
    """Product records under warehouse names; the crawl ``source`` is dropped."""
    return _rename(products, STG_PRODUCT_COLUMNS)


def stg_cart_products(staged: DataFrame) -> DataFrame:
    """Distinct cart lines of all events; line options are not part of a line.

    The explode is narrow; the distinct is one shuffle on the seven line columns,
    with map-side partial deduplication.
    """
    lines = staged.filter(F.size("cart_products") > 0).select(
        "event_id", "store_id", "order_id", F.explode("cart_products").alias("l"))
    return lines.select(
        "event_id", "store_id", "order_id",
        F.col("l.product_id").alias("product_id"), F.col("l.amount").alias("amount"),
        F.col("l.price").alias("price"), F.col("l.currency").alias("currency"),
    ).distinct()


def stg_options(staged: DataFrame) -> DataFrame:
    """One row per top-level option entry; duplicates kept, cart-line options ignored."""
    return staged.select("event_id", F.explode("option").alias("o")).select(
        "event_id", F.col("o.option_id").alias("option_id"), F.col("o.option_label").alias("option_label"),
        F.col("o.value_id").alias("value_id"), F.col("o.value_label").alias("value_label"))


def parse_prices(cart_lines: DataFrame) -> DataFrame:
    return cart_lines.withColumn("price_numeric", parse_price(F.col("price")))


def cart_prices_usd(priced: DataFrame, rates: DataFrame) -> DataFrame:
    """US-dollar prices: each line times every matching rate row, or times 1 when no row
    matches or the rate is NULL. The rate table is tiny and broadcast after a size check."""
    fx = broadcast_if_small(rates.select(F.col("currency").alias("fx_currency"), "rate_to_usd"))
    joined = priced.join(fx, priced["currency"] == fx["fx_currency"], "left")
    return joined.select(
        "event_id", "store_id", "order_id", "product_id", "amount",
        (F.col("price_numeric") * F.coalesce(F.col("rate_to_usd"), F.lit(1.0))).alias("price_usd"))


# DuckDB reference statements over file_arrivals, landing_lines and exchange_rates.
CART_LINES_SQL = f"""{LOADED_LINES_SQL},
events AS (
    SELECT json_extract_string(line, '$._id') AS event_id, json_extract_string(line, '$.store_id') AS store_id,
           json_extract_string(line, '$.order_id') AS order_id, json_extract_string(line, '$.collection') AS collection,
           json_extract(CASE WHEN json_valid(line) THEN line END, '$.cart_products[*]') AS lines
    FROM summary_lines
),
stg_cart_products AS (
    SELECT DISTINCT event_id, store_id, order_id,
           json_extract_string(l, '$.product_id') AS product_id, json_extract_string(l, '$.amount') AS amount,
           json_extract_string(l, '$.price') AS price, json_extract_string(l, '$.currency') AS currency
    FROM (SELECT event_id, store_id, order_id, unnest(lines) AS l FROM events WHERE len(lines) > 0)
),
parse_prices AS (
    SELECT *, CASE
        WHEN regexp_full_match(price, '[0-9]{{1,3}}(,[0-9]{{3}})*[.][0-9]{{2}}') THEN TRY_CAST(replace(price, ',', '') AS DOUBLE)
        WHEN regexp_full_match(price, '[0-9]{{1,3}}([.][0-9]{{3}})*,[0-9]{{2}}')
            THEN TRY_CAST(replace(replace(price, '.', ''), ',', '.') AS DOUBLE)
        WHEN regexp_full_match(price, '[0-9]+[.][0-9]{{2}}') THEN TRY_CAST(price AS DOUBLE)
        WHEN regexp_full_match(price, '[0-9]+,[0-9]{{2}}') THEN TRY_CAST(replace(price, ',', '.') AS DOUBLE)
        ELSE TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) END AS price_numeric
    FROM stg_cart_products
),
cart_prices_usd AS (
    SELECT p.event_id, p.store_id, p.order_id, p.product_id, p.amount,
           p.price_numeric * coalesce(r.rate_to_usd, 1.0) AS price_usd
    FROM parse_prices p LEFT JOIN exchange_rates r ON p.currency = r.currency
)"""

STG_CART_PRODUCTS_SQL = f"""WITH {CART_LINES_SQL}
SELECT * FROM stg_cart_products"""

PARSE_PRICES_SQL = f"""WITH {CART_LINES_SQL}
SELECT * FROM parse_prices"""

CART_PRICES_USD_SQL = f"""WITH {CART_LINES_SQL}
SELECT * FROM cart_prices_usd"""

STG_LOCATIONS_SQL = f"""WITH {LOADED_LINES_SQL}
SELECT json_extract_string(line, '$.ip') AS ip_address, json_extract_string(line, '$.country_code') AS country_code,
       json_extract_string(line, '$.country_name') AS country_name, json_extract_string(line, '$.region') AS region_name,
       json_extract_string(line, '$.city') AS city_name
FROM location_lines"""

STG_OPTIONS_BODY_SQL = """option_items AS (
    SELECT json_extract_string(line, '$._id') AS event_id, unnest(json_extract(line, '$.option[*]')) AS o
    FROM summary_lines
),
stg_options AS (
    SELECT event_id, json_extract_string(o, '$.option_id') AS option_id,
           json_extract_string(o, '$.option_label') AS option_label,
           json_extract_string(o, '$.value_id') AS value_id, json_extract_string(o, '$.value_label') AS value_label
    FROM option_items
)"""

# Staged options over the loaded lines, as CTEs.
STG_OPTIONS_SQL_CTE = f"""{LOADED_LINES_SQL},
{STG_OPTIONS_BODY_SQL}"""

STG_OPTIONS_SQL = f"""WITH {STG_OPTIONS_SQL_CTE}
SELECT * FROM stg_options"""

STG_PRODUCTS_SQL_CTE = f"""{LANDED_PRODUCTS_SQL_CTE},
stg_products AS (
    SELECT product_id, product_name, sku AS product_sku, type_id AS product_type_id,
           attribute_set AS attribute_set_name, price AS base_price, min_price, max_price, gold_weight,
           product_type, category AS category_id, category_name, store_code, gender, catalog_url
    FROM landed_products
)"""

STG_PRODUCTS_SQL = f"""WITH {STG_PRODUCTS_SQL_CTE}
SELECT * FROM stg_products"""
