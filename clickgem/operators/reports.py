"""Checks and reports over the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickgem.functions.calendar import epoch_text_date, epoch_text_time
from clickgem.operators.marts import EVENT_DATE_SQL, NULL_KEY_SQL, STAR_SQL
from clickgem.operators.skew import hot_keys, salted_left_join
from clickgem.operators.staging import STG_OPTIONS_BODY_SQL


def key_checks(df: DataFrame, model: str, column: str) -> DataFrame:
    """Two rows for one key column: 'unique' (distinct non-null values on more than
    one row) and 'not_null' (NULL rows), each with ``failures`` and ``passed``."""
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("dup"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nul"))
    rows = F.array(
        F.struct(F.lit("unique").alias("check"), F.col("dup").alias("failures")),
        F.struct(F.lit("not_null").alias("check"), F.col("nul").alias("failures")))
    return agg.select(F.inline(rows)).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "check", "failures",
        (F.col("failures") == 0).alias("passed"))


def star_quality_checks(models: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Unique and not-null checks for each (model, column, DataFrame)."""
    return reduce(DataFrame.unionByName, [key_checks(df, m, c) for m, c, df in models])


def source_freshness(summary: DataFrame, as_of: Column, warn_hours: float, error_hours: float) -> DataFrame:
    """Age of the latest loaded event against warn and error thresholds."""
    latest = summary.agg(F.max(epoch_text_time(F.col("time_stamp"))).alias("latest_event_at"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("latest_event_at"))) / F.lit(3_600_000_000.0)
    return latest.select(
        "latest_event_at", age.alias("age_hours"),
        F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass").alias("status"))


def daily_sales_by_country(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, fact lines and US-dollar revenue per (date_key, country_code)."""
    # Unmatched rows and a shared address are hot here.
    hot = hot_keys(fact, ["location_key"])["location_key"]
    j = salted_left_join(fact, locations.select("location_key", "country_code"), "location_key", hot)
    return j.groupBy("date_key", "country_code").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("fact_lines"),
        F.sum("price_usd").alias("revenue_usd"))


def product_sales_ranking(fact: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by US-dollar revenue, ties by product id.

    Revenue is aggregated per product first (partial aggregation map-side), so the
    global ordering sees one row per product; ``orderBy().limit()`` plans a
    take-ordered top-k that keeps only ``top`` rows per task.
    """
    per = fact.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("price_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.lit(1)).alias("fact_lines"))
    ranked = per.orderBy(F.desc("revenue_usd"), F.asc("product_id")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(
            F.desc("revenue_usd"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id", "revenue_usd", "fact_lines")


# Event types of the steps towards a sale.
FUNNEL_STEPS = {"viewed_devices": "view_product_detail", "carted_devices": "add_to_cart_action",
                "purchased_devices": "checkout_success"}
# Pages that show recommendations; their event types end in ``_visible`` and ``_clicked``.
RECOMMENDING_PAGES = ("product_detail", "listing_page", "landing_page")


def product_funnel_by_day(staged: DataFrame) -> DataFrame:
    """Distinct devices per UTC day and store that viewed a product, filled a cart and bought.

    Empty device ids are not devices. Devices are made distinct first, so a busy store's
    counts add up from partial ones.
    """
    seen = staged.filter(F.col("collection").isin(*FUNNEL_STEPS.values())).select(
        epoch_text_date(F.col("time_stamp")).alias("event_date"), "store_id", "collection", "device_id").distinct()
    return seen.groupBy("event_date", "store_id").agg(*[
        F.count_if((F.col("collection") == step) & (F.col("device_id") != "")).alias(name)
        for name, step in FUNNEL_STEPS.items()])


def top_search_terms(staged: DataFrame) -> DataFrame:
    """Search terms of each store and week (from Sunday) with their searches and rank.

    Terms are taken as typed. The rank comes from the number of terms at each count of
    searches, so no task sorts all terms of a busy store.
    """
    day = epoch_text_date(F.col("time_stamp"))
    group = ["store_id", "week_start"]
    terms = staged.filter(F.col("event_id").isNotNull() & (F.col("key_search") != "")).groupBy(
        "store_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week_start"), "key_search",
    ).agg(F.count_distinct("event_id").alias("searches"))
    before = Window.partitionBy(*group).orderBy(F.desc("searches")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = terms.groupBy(*group, "searches").agg(F.count("*").alias("n")).select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "searches")],
        (1 + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("rank"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "searches")])
    return terms.join(ranks, same).select(*group, "key_search", "searches", "rank")


def recommendation_click_through(staged: DataFrame) -> DataFrame:
    """Clicks on recommendations per position against all events that showed some.

    A showing has no position of its own: it shows every position at once.
    """
    kind = F.when(F.col("collection").isin(*[f"{p}_recommendation_clicked" for p in RECOMMENDING_PAGES]), "clicked").when(
        F.col("collection").isin(*[f"{p}_recommendation_visible" for p in RECOMMENDING_PAGES]), "shown")
    positions = [F.when(F.col(c).rlike(r"^[0-9]{1,9}\z"), F.col(c).try_cast("int"))
                 for c in ("recommendation_clicked_position", "recommendation_product_position")]
    events = staged.filter(F.col("event_id").isNotNull()).select("event_id", kind.alias("kind"), F.coalesce(*positions).alias("p"))
    counts = events.filter(F.col("kind").isNotNull()).groupBy(
        "kind", F.when(F.col("kind") == "clicked", F.col("p")).alias("position")).agg(F.count_distinct("event_id").alias("n"))
    # A handful of rows is left: one per position and one for all showings.
    shown = F.coalesce(F.sum(F.when(F.col("kind") == "shown", F.col("n"))).over(Window.partitionBy(F.lit(0))), F.lit(0))
    return counts.withColumn("shown", shown).filter(F.col("kind") == "clicked").select(
        "position", "shown", F.col("n").alias("clicked"), F.when(F.col("shown") > 0, F.col("n") / F.col("shown")).alias("click_through"))


def daily_event_counts(staged: DataFrame) -> DataFrame:
    """Loaded events per UTC day and event type."""
    return staged.select(epoch_text_date(F.col("time_stamp")).alias("event_date"), "collection").groupBy(
        "event_date", "collection").agg(F.count(F.lit(1)).alias("event_count"))


# DuckDB reference statements over file_arrivals, landing_lines and exchange_rates.
DAILY_EVENT_COUNTS_SQL = f"""WITH {STAR_SQL}
SELECT {EVENT_DATE_SQL} AS event_date, collection, count(*) AS event_count FROM stg_events GROUP BY ALL"""

DAILY_SALES_BY_COUNTRY_SQL = f"""WITH {STAR_SQL}
SELECT f.date_key, l.country_code, count(DISTINCT f.order_id) AS orders, count(*) AS fact_lines,
       sum(f.price_usd) AS revenue_usd
FROM fact_sales_order f LEFT JOIN dim_locations l ON f.location_key = l.location_key
GROUP BY f.date_key, l.country_code"""

PRODUCT_SALES_RANKING_SQL = f"""WITH {STAR_SQL},
per AS (SELECT product_id, coalesce(sum(price_usd), 0.0) AS revenue_usd, count(*) AS fact_lines
        FROM fact_sales_order WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, product_id) AS INTEGER) AS rank, product_id, revenue_usd, fact_lines
FROM per ORDER BY revenue_usd DESC, product_id LIMIT 10"""

SOURCE_FRESHNESS_SQL = f"""WITH {STAR_SQL},
latest AS (
    SELECT CAST(to_timestamp(max(CAST(time_stamp AS BIGINT))) AS TIMESTAMP) AS latest_event_at
    FROM stg_events WHERE regexp_full_match(time_stamp, '-?[0-9]+')
),
as_of AS (SELECT CAST(max(arrived_at) AS TIMESTAMP) AS as_of FROM file_arrivals),
aged AS (
    SELECT latest_event_at, (epoch_us(as_of) - epoch_us(latest_event_at)) / 3600000000.0 AS age_hours
    FROM latest, as_of
)
SELECT latest_event_at, age_hours,
       CASE WHEN age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM aged"""

def _key_check_sql(model: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS \"check\", "
            f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS failures "
            f"FROM (SELECT {column}, count(*) AS n FROM {model} WHERE {column} IS NOT NULL GROUP BY {column}) "
            f"UNION ALL SELECT '{model}', '{column}', 'not_null', "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) FROM {model}")


STAR_QUALITY_CHECKS_SQL = f"""WITH {STAR_SQL},
{STG_OPTIONS_BODY_SQL},
dim_options AS (
    SELECT md5(concat_ws('-', coalesce(option_id, {NULL_KEY_SQL}), coalesce(value_id, {NULL_KEY_SQL}))) AS option_key
    FROM (SELECT DISTINCT option_id, option_label, value_id, value_label FROM stg_options)
),
checks AS (
    {" UNION ALL ".join(_key_check_sql(m, c) for m, c in (
        ("stg_events", "event_id"), ("dim_customers", "customer_key"), ("dim_devices", "device_key"),
        ("dim_locations", "location_key"), ("dim_options", "option_key"), ("dim_products", "product_key")))}
)
SELECT model, column_name, "check", failures, failures = 0 AS passed FROM checks"""
