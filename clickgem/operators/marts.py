"""Star-schema marts: six dimensions and the sales fact.

Dimensions are built from all staged events; the fact starts from completed
checkouts only (a tiny share of events), so it filters before any join. Joins
against dimensions whose size grows with the data (customers, locations) shuffle
on their keys under AQE; the date and product dimensions are broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.functions.calendar import date_attributes, epoch_number, epoch_text_date
from clickgem.functions.keys import surrogate_key
from clickgem.functions.prices import parse_price
from clickgem.operators.skew import hot_keys, salted_left_join
from clickgem.session import work_root
from clickgem.operators.staging import CART_LINES_SQL, STG_OPTIONS_SQL_CTE, STG_PRODUCTS_SQL_CTE
from clickgem.sources.tables import broadcast_if_small

FACT_COLUMNS = ("event_id", "order_id", "product_id", "store_id", "is_paypal", "price_usd",
                "amount", "date_key", "customer_key", "product_key", "location_key")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_sku", "product_name", "product_type",
                       "attribute_set_name", "base_price", "min_price", "max_price", "gold_weight",
                       "gender", "category_id", "category_name", "catalog_url")


def dim_customers(staged: DataFrame) -> DataFrame:
    """One row per (customer_id, email_address); first and last seen compare as text."""
    per = staged.groupBy("customer_id", "email_address").agg(
        F.min("time_stamp").alias("first_seen_at"), F.max("time_stamp").alias("last_seen_at"))
    return per.select(surrogate_key("customer_id", "email_address").alias("customer_key"),
                      "customer_id", "email_address", "first_seen_at", "last_seen_at")


def dim_customers_unique(staged: DataFrame) -> DataFrame:
    """One row per customer_id, with the email of its latest event (by integer time stamp).

    The guest id carries a tenth of all rows; the aggregation is map-side combined,
    so each task sends one partial row per customer.
    """
    ts = epoch_number(F.col("time_stamp"))
    per = staged.select("customer_id", "email_address", "time_stamp", ts.alias("ts")).groupBy("customer_id").agg(
        F.max_by("email_address", F.struct(F.col("ts"), F.col("email_address"))).alias("email_address"),
        F.min("time_stamp").alias("first_seen_at"), F.max("time_stamp").alias("last_seen_at"))
    return per.select(surrogate_key("customer_id").alias("customer_key"),
                      "customer_id", "email_address", "first_seen_at", "last_seen_at")


def dim_devices(staged: DataFrame) -> DataFrame:
    d = staged.select("device_id", "user_agent", "resolution").distinct()
    return d.select(surrogate_key("device_id", "user_agent", "resolution").alias("device_key"),
                    "device_id", "user_agent", "resolution")


def dim_locations(staged_locations: DataFrame) -> DataFrame:
    """Distinct location rows keyed on the IP alone (an IP with two attribute sets repeats its key)."""
    d = staged_locations.select("ip_address", "country_code", "country_name", "region_name", "city_name").distinct()
    return d.select(surrogate_key("ip_address").alias("location_key"), *d.columns)


def dim_locations_unique(staged_locations: DataFrame) -> DataFrame:
    """Exactly one row per non-null IP; all four attributes come from one source row."""
    attrs = F.struct("country_code", "country_name", "region_name", "city_name")
    per = staged_locations.filter(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(
        F.min(attrs).alias("a"))
    return per.select(surrogate_key("ip_address").alias("location_key"), "ip_address",
                      "a.country_code", "a.country_name", "a.region_name", "a.city_name")


def dim_options(staged_options: DataFrame) -> DataFrame:
    d = staged_options.select("option_id", "option_label", "value_id", "value_label").distinct()
    return d.select(surrogate_key("option_id", "value_id").alias("option_key"), *d.columns)


def dim_date(staged: DataFrame) -> DataFrame:
    """Distinct UTC event dates with calendar attributes; dates without events are absent."""
    dates = staged.select(epoch_text_date(F.col("time_stamp")).alias("d")).filter(F.col("d").isNotNull()).distinct()
    return dates.select(*date_attributes(F.col("d")))


def date_spine(staged: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last event date, with calendar attributes."""
    bounds = staged.select(epoch_text_date(F.col("time_stamp")).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d"))
    return days.select(*date_attributes(F.col("d")))


def dim_products(staged_products: DataFrame) -> DataFrame:
    """Product rows with a key on (product_id, product_name); duplicates kept."""
    return staged_products.select(surrogate_key("product_id", "product_name").alias("product_key"),
                                  *[c for c in DIM_PRODUCT_COLUMNS if c != "product_key"])


def dim_products_unique(products: DataFrame) -> DataFrame:
    """One dimension row per product_id (NULL is one group), all columns from one row."""
    rest = [c for c in DIM_PRODUCT_COLUMNS if c != "product_id"]
    per = products.groupBy("product_id").agg(F.min(F.struct(*rest)).alias("r"))
    return per.select(*[F.col(f"r.{c}").alias(c) if c != "product_id" else F.col("product_id")
                        for c in DIM_PRODUCT_COLUMNS])


def fact_sales_order(staged: DataFrame, cart_usd: DataFrame, customers: DataFrame,
                     dates: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Completed checkouts by cart line in US dollars, with customer, date, location and product keys.

    Each left join multiplies a row by its matches (a customer with two emails doubles
    their rows); NULLs match nothing; a line whose product id is not an integer keeps
    a NULL product key. The customer and location joins salt their hot keys.
    """
    checkouts = staged.filter(F.col("collection") == "checkout_success").select(
        "event_id", "order_id", "store_id", "is_paypal", "customer_id", "ip_address", "time_stamp")
    ids = checkouts.select("event_id").distinct()
    lines = cart_usd.join(ids, "event_id", "left_semi").select(
        "event_id", F.col("product_id").alias("line_product_id"), "price_usd", "amount")
    # Stored once: the hot-key checks and both salted joins read it.
    work_root(staged.sparkSession)
    f = checkouts.join(lines, "event_id", "left").checkpoint()
    hot = hot_keys(f, ["customer_id", "ip_address"])
    # The guest id carries a large share of checkouts and fans out over its emails.
    f = salted_left_join(f, customers.select("customer_id", "customer_key"), "customer_id", hot["customer_id"])
    day = broadcast_if_small(dates.select(F.col("full_date").alias("_d"), "date_key"))
    f = f.withColumn("_d", epoch_text_date(F.col("time_stamp"))).join(day, "_d", "left")
    # A shared NAT address carries a large share of events.
    f = salted_left_join(f, locations.select("ip_address", "location_key"), "ip_address", hot["ip_address"])
    return _with_product_key(f, products).withColumnRenamed("line_product_id", "product_id").select(*FACT_COLUMNS)


def _with_product_key(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with the key of the product that ``line_product_id``, read as an integer, names."""
    keys = broadcast_if_small(products.select(F.col("product_id").try_cast("bigint").alias("_pid"), "product_key"))
    pid = F.when(F.col("line_product_id").rlike(r"^-?[0-9]+\z"), F.col("line_product_id").try_cast("bigint"))
    return lines.withColumn("_line_pid", pid).join(keys, F.col("_line_pid") == F.col("_pid"), "left")


def distinct_lines() -> Column:
    """The different lines of an event's cart, without their options."""
    fields = ("product_id", "amount", "price", "currency")
    return F.array_distinct(F.transform("cart_products", lambda l: F.struct(*[l.getField(n).alias(n) for n in fields])))


def priced_lines(rows: DataFrame, rates: DataFrame, line: str = "l") -> DataFrame:
    """All columns and ``price_usd``, the dollar price of the cart line in column ``line``.

    A currency with several rates takes the largest; one without a rate counts as dollars.
    """
    rate = broadcast_if_small(rates.groupBy(F.col("currency").alias("_currency")).agg(F.max("rate_to_usd").alias("_rate")))
    joined = rows.join(rate, F.col(f"{line}.currency") == F.col("_currency"), "left")
    price = parse_price(F.col(f"{line}.price")) * F.coalesce("_rate", F.lit(1.0))
    return joined.withColumn("price_usd", price).drop("_currency", "_rate")


def fact_sales_unique(staged: DataFrame, rates: DataFrame, customers: DataFrame, locations: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The sales fact without fan-out: one row per completed checkout and distinct cart line.

    The dimensions hold one row per customer, address and product, so no join adds rows.
    Repeated events count once, an empty cart gives one row without a product, and a
    currency with several rates takes the largest.
    """
    work_root(staged.sparkSession)
    f = staged.filter(F.col("collection") == "checkout_success").distinct().select(
        "event_id", "order_id", "store_id", "is_paypal", "customer_id", "ip_address",
        F.date_format(epoch_text_date(F.col("time_stamp")), "yyyyMMdd").cast("bigint").alias("date_key"),
        F.explode_outer(distinct_lines()).alias("l")).checkpoint()
    hot = hot_keys(f, ["customer_id", "ip_address"])
    f = priced_lines(f, rates).select("*", F.col("l.product_id").alias("line_product_id"), "l.amount")
    f = salted_left_join(f, customers.select("customer_id", "customer_key"), "customer_id", hot["customer_id"])
    f = salted_left_join(f, locations.select("ip_address", "location_key"), "ip_address", hot["ip_address"])
    return _with_product_key(f, products).withColumnRenamed("line_product_id", "product_id").select(*FACT_COLUMNS)


def with_event_date(fact: DataFrame) -> DataFrame:
    """The fact plus ``event_date``, the date of ``date_key``."""
    return fact.withColumn("event_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))


def write_fact_partitioned(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by event date, clustered by customer and product keys.

    Range partitioning on (date, customer key, product key) splits a busy date over
    several tasks while keeping each file sorted and non-overlapping, so date-range
    reads prune to their folders and key lookups skip row groups by min/max stats.
    """
    dated = with_event_date(fact)
    (dated.repartitionByRange("event_date", "customer_key", "product_key")
     .sortWithinPartitions("event_date", "customer_key", "product_key")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


# DuckDB reference statements over file_arrivals, landing_lines and exchange_rates.
NULL_KEY_SQL = "'_dbt_utils_surrogate_key_null_'"
DATE_ATTRIBUTES_SQL = """CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date, CAST(year(d) AS BIGINT) AS year,
       CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month, monthname(d) AS month_name,
       CAST(strftime(d, '%U') AS BIGINT) AS week_of_year, CAST(day(d) AS BIGINT) AS day_of_month,
       CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week, dayname(d) AS day_name"""
EVENT_DATE_SQL = """CASE WHEN regexp_full_match(time_stamp, '-?[0-9]+')
    THEN CAST(to_timestamp(CAST(time_stamp AS BIGINT)) AS DATE) END"""

STAR_SQL = f"""{CART_LINES_SQL},
stg_events AS (
    SELECT json_extract_string(line, '$._id') AS event_id, json_extract_string(line, '$.store_id') AS store_id,
           json_extract_string(line, '$.user_id_db') AS customer_id, json_extract_string(line, '$.device_id') AS device_id,
           json_extract_string(line, '$.order_id') AS order_id, json_extract_string(line, '$.collection') AS collection,
           json_extract_string(line, '$.ip') AS ip_address, json_extract_string(line, '$.resolution') AS resolution,
           json_extract_string(line, '$.user_agent') AS user_agent, json_extract_string(line, '$.time_stamp') AS time_stamp,
           json_extract_string(line, '$.email_address') AS email_address,
           json_extract_string(line, '$.is_paypal') AS is_paypal
    FROM summary_lines
),
dim_customers AS (
    SELECT md5(concat_ws('-', coalesce(customer_id, {NULL_KEY_SQL}), coalesce(email_address, {NULL_KEY_SQL}))) AS customer_key,
           customer_id, email_address, min(time_stamp) AS first_seen_at, max(time_stamp) AS last_seen_at
    FROM stg_events GROUP BY customer_id, email_address
),
dim_devices AS (
    SELECT md5(concat_ws('-', coalesce(device_id, {NULL_KEY_SQL}), coalesce(user_agent, {NULL_KEY_SQL}),
                         coalesce(resolution, {NULL_KEY_SQL}))) AS device_key, device_id, user_agent, resolution
    FROM (SELECT DISTINCT device_id, user_agent, resolution FROM stg_events)
),
dim_locations AS (
    SELECT md5(coalesce(ip_address, {NULL_KEY_SQL})) AS location_key, *
    FROM (SELECT DISTINCT json_extract_string(line, '$.ip') AS ip_address,
                 json_extract_string(line, '$.country_code') AS country_code,
                 json_extract_string(line, '$.country_name') AS country_name,
                 json_extract_string(line, '$.region') AS region_name, json_extract_string(line, '$.city') AS city_name
          FROM location_lines)
),
event_dates AS (SELECT DISTINCT {EVENT_DATE_SQL} AS d FROM stg_events),
dim_date AS (SELECT {DATE_ATTRIBUTES_SQL} FROM event_dates WHERE d IS NOT NULL),
dim_products AS (
    SELECT md5(concat_ws('-', coalesce(CAST(product_id AS VARCHAR), {NULL_KEY_SQL}), coalesce(product_name, {NULL_KEY_SQL})))
               AS product_key, product_id
    FROM (SELECT TRY_CAST(json_extract_string(line, '$.product_id') AS BIGINT) AS product_id,
                 json_extract_string(line, '$.product_name') AS product_name FROM product_lines)
),
fact_sales_order AS (
    SELECT c.event_id, c.order_id, l.product_id, c.store_id, c.is_paypal, l.price_usd, l.amount,
           dd.date_key, cu.customer_key, p.product_key, lo.location_key
    FROM (SELECT *, {EVENT_DATE_SQL} AS d FROM stg_events WHERE collection = 'checkout_success') c
    LEFT JOIN cart_prices_usd l ON c.event_id = l.event_id
    LEFT JOIN dim_customers cu ON c.customer_id = cu.customer_id
    LEFT JOIN dim_date dd ON c.d = dd.full_date
    LEFT JOIN dim_locations lo ON c.ip_address = lo.ip_address
    LEFT JOIN dim_products p
        ON p.product_id = CASE WHEN regexp_full_match(l.product_id, '-?[0-9]+') THEN TRY_CAST(l.product_id AS BIGINT) END
)"""

DIM_CUSTOMERS_SQL = f"""WITH {STAR_SQL}
SELECT * FROM dim_customers"""

DIM_DEVICES_SQL = f"""WITH {STAR_SQL}
SELECT * FROM dim_devices"""

DIM_LOCATIONS_SQL = f"""WITH {STAR_SQL}
SELECT * FROM dim_locations"""

DIM_DATE_SQL = f"""WITH {STAR_SQL}
SELECT * FROM dim_date"""

DATE_SPINE_SQL = f"""WITH {STAR_SQL},
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
         FROM event_dates WHERE d IS NOT NULL)
SELECT {DATE_ATTRIBUTES_SQL} FROM days"""

FACT_SALES_ORDER_SQL = f"""WITH {STAR_SQL}
SELECT * FROM fact_sales_order"""

DIM_OPTIONS_SQL = f"""WITH {STG_OPTIONS_SQL_CTE}
SELECT md5(concat_ws('-', coalesce(option_id, {NULL_KEY_SQL}), coalesce(value_id, {NULL_KEY_SQL}))) AS option_key,
       option_id, option_label, value_id, value_label
FROM (SELECT DISTINCT option_id, option_label, value_id, value_label FROM stg_options)"""

DIM_PRODUCTS_SQL = f"""WITH {STG_PRODUCTS_SQL_CTE}
SELECT md5(concat_ws('-', coalesce(CAST(product_id AS VARCHAR), {NULL_KEY_SQL}), coalesce(product_name, {NULL_KEY_SQL})))
           AS product_key,
       product_id, product_sku, product_name, product_type, attribute_set_name, base_price, min_price, max_price,
       gold_weight, gender, category_id, category_name, catalog_url
FROM stg_products"""
