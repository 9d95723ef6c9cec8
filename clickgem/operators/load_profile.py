"""Profiles of the loaded raw tables, row counts and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgem.streaming.landing import LOADED_LINES_SQL

NULL_PROFILE_FIELDS = (("null_id", "_id"), ("null_store_id", "store_id"), ("null_ip", "ip"),
                       ("null_collection", "collection"), ("null_time_stamp", "time_stamp"),
                       ("null_product_id", "product_id"))


def loaded_event_distribution(summary: DataFrame) -> DataFrame:
    """Loaded summary rows per event type, largest first."""
    return (summary.groupBy("collection").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc_nulls_last("collection")))


def null_profile(summary: DataFrame) -> DataFrame:
    """Rows where each key field is NULL ('' is a value)."""
    return summary.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(n) for n, c in NULL_PROFILE_FIELDS])


def distinct_profile(summary: DataFrame) -> DataFrame:
    """Exact distinct non-null store, event type, IP and device values."""
    return summary.agg(
        F.count_distinct("store_id").alias("distinct_stores"),
        F.count_distinct("collection").alias("distinct_collections"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct("device_id").alias("distinct_devices"))


# Entries of a theta sketch, as a power of two: exact up to that many values, then about 1% off.
SKETCH_SIZE = 14
DISTINCT_PROFILE_COLUMNS = (("distinct_stores", "store_id"), ("distinct_collections", "collection"),
                            ("distinct_ips", "ip"), ("distinct_devices", "device_id"))


def approx_distinct_profile(summary: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimates of the four distinct counts of :func:`distinct_profile`, in one pass.

    Sketches skip empty text, which is a value here, so each value gets a letter before it.
    """
    return summary.agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), c), size)).cast("double").alias(n)
        for n, c in DISTINCT_PROFILE_COLUMNS])


def location_profile(locations: DataFrame) -> DataFrame:
    return locations.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct("country_code").alias("distinct_countries"),
        F.count_if(F.col("country_code").isNull()).cast("bigint").alias("null_country"))


def product_profile(products: DataFrame) -> DataFrame:
    name = F.col("product_name")
    return products.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("category_name").alias("distinct_categories"),
        F.count_if(name.isNull() | (name == "")).cast("bigint").alias("missing_name"))


def row_counts(loaded: DataFrame, tables: tuple[str, ...]) -> DataFrame:
    """Rows per raw table, with 0 for a table that received nothing."""
    spark = loaded.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    counts = loaded.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def reconcile_counts(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Source record counts against loaded row counts per table (both ``table_name, *_count``)."""
    j = loaded.join(source, "table_name", "left")
    src = F.coalesce(F.col("source_count"), F.lit(0)).cast("bigint")
    diff = F.col("row_count") - src
    return j.select("table_name", src.alias("source_count"), F.col("row_count").alias("loaded_count"),
                    diff.alias("difference"), (diff == 0).alias("matches"))


# DuckDB reference statements over file_arrivals and landing_lines.
SUMMARY_FIELDS_SQL = f"""{LOADED_LINES_SQL},
summary AS (
    SELECT json_extract_string(line, '$._id') AS _id, json_extract_string(line, '$.store_id') AS store_id,
           json_extract_string(line, '$.ip') AS ip, json_extract_string(line, '$.collection') AS collection,
           json_extract_string(line, '$.time_stamp') AS time_stamp,
           json_extract_string(line, '$.product_id') AS product_id,
           json_extract_string(line, '$.device_id') AS device_id
    FROM summary_lines
)"""

ROW_COUNTS_SQL = f"""WITH {LOADED_LINES_SQL},
names AS (SELECT unnest(['summary', 'ip_locations', 'product_details']) AS table_name)
SELECT n.table_name, CAST(count(l.line_no) AS BIGINT) AS row_count
FROM names n LEFT JOIN loaded l ON l.table_name = n.table_name GROUP BY n.table_name"""

LOADED_EVENT_DISTRIBUTION_SQL = f"""WITH {SUMMARY_FIELDS_SQL}
SELECT collection, count(*) AS event_count FROM summary GROUP BY collection ORDER BY event_count DESC"""

NULL_PROFILE_SQL = f"""WITH {SUMMARY_FIELDS_SQL}
SELECT count(*) FILTER (WHERE _id IS NULL) AS null_id, count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
       count(*) FILTER (WHERE ip IS NULL) AS null_ip, count(*) FILTER (WHERE collection IS NULL) AS null_collection,
       count(*) FILTER (WHERE time_stamp IS NULL) AS null_time_stamp,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_id
FROM summary"""

DISTINCT_PROFILE_SQL = f"""WITH {SUMMARY_FIELDS_SQL}
SELECT count(DISTINCT store_id) AS distinct_stores, count(DISTINCT collection) AS distinct_collections,
       count(DISTINCT ip) AS distinct_ips, count(DISTINCT device_id) AS distinct_devices
FROM summary"""

LOCATION_PROFILE_SQL = f"""WITH {LOADED_LINES_SQL},
locations AS (SELECT json_extract_string(line, '$.ip') AS ip,
                     json_extract_string(line, '$.country_code') AS country_code FROM location_lines)
SELECT count(*) AS total_rows, count(DISTINCT ip) AS distinct_ips, count(DISTINCT country_code) AS distinct_countries,
       count(*) FILTER (WHERE country_code IS NULL) AS null_country
FROM locations"""

READ_LANDED_LOCATIONS_SQL = f"""WITH {LOADED_LINES_SQL}
SELECT json_extract_string(line, '$.ip') AS ip, json_extract_string(line, '$.country_code') AS country_code,
       json_extract_string(line, '$.country_name') AS country_name, json_extract_string(line, '$.region') AS region,
       json_extract_string(line, '$.city') AS city
FROM location_lines"""

PRODUCT_PROFILE_SQL = f"""WITH {LOADED_LINES_SQL},
products AS (SELECT json_extract_string(line, '$.product_id') AS product_id,
                    json_extract_string(line, '$.product_name') AS product_name,
                    json_extract_string(line, '$.category_name') AS category_name FROM product_lines)
SELECT count(*) AS total_rows, count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT category_name) AS distinct_categories,
       count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS missing_name
FROM products"""

# Landed product lines with the column types inference gives when ids, prices and
# categories are all numeric text.
LANDED_PRODUCTS_SQL_CTE = f"""{LOADED_LINES_SQL},
landed_products AS (
    SELECT TRY_CAST(json_extract_string(line, '$.product_id') AS BIGINT) AS product_id,
           json_extract_string(line, '$.product_name') AS product_name, json_extract_string(line, '$.sku') AS sku,
           json_extract_string(line, '$.attribute_set') AS attribute_set, json_extract_string(line, '$.type_id') AS type_id,
           TRY_CAST(json_extract_string(line, '$.price') AS DOUBLE) AS price,
           TRY_CAST(json_extract_string(line, '$.min_price') AS DOUBLE) AS min_price,
           TRY_CAST(json_extract_string(line, '$.max_price') AS DOUBLE) AS max_price,
           json_extract_string(line, '$.gold_weight') AS gold_weight,
           json_extract_string(line, '$.product_type') AS product_type,
           TRY_CAST(json_extract_string(line, '$.category') AS BIGINT) AS category,
           json_extract_string(line, '$.category_name') AS category_name,
           json_extract_string(line, '$.store_code') AS store_code, json_extract_string(line, '$.gender') AS gender,
           json_extract_string(line, '$.catalog_url') AS catalog_url, json_extract_string(line, '$.source') AS source
    FROM product_lines
)"""

READ_LANDED_PRODUCTS_SQL = f"""WITH {LANDED_PRODUCTS_SQL_CTE}
SELECT * FROM landed_products"""
