"""Star-schema build over the landed raw tables: staging, dimensions, fact and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.operators import geo, marts, reports, staging
from clickgem.plans.ingest import ip_locations
from clickgem.plans.inputs import Landed, landed_locations, landed_products, landed_summary, table
from clickgem.session import run_folder
from clickgem.sources.tables import materialize, replace_table


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_events(landed_summary(spark, root))


def store_staged(staged: DataFrame, path: str) -> DataFrame:
    """Staged events stored in one folder per event type, with the folder as ``event_folder``.

    Folder names cannot tell an empty type from a missing one, so ``collection`` stays a
    column of its own; filter on ``event_folder`` to read only some folders. Rows are dealt to
    tasks by event type and size, so a folder's number of files follows its size.
    """
    foldered = staged.withColumn("event_folder", F.col("collection"))
    return materialize(foldered.hint("rebalance", F.col("event_folder")), path, ["event_folder"])


def stored_stg_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged events stored as a table partitioned by event type (the shared scan of the marts)."""
    out = run_folder(spark, "stg_events")
    return store_staged(stg_events(spark, root), f"{out}/stg_events").drop("event_folder")


def stg_events_typed(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_events_typed(stg_events(spark, root))


def stg_locations(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_locations(landed_locations(spark, root))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_products(landed_products(spark, root))


def stg_cart_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_cart_products(stg_events(spark, root))


def stg_options(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_options(stg_events(spark, root))


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.parse_prices(stg_cart_products(spark, root))


def cart_prices_usd(spark: SparkSession, root: str) -> DataFrame:
    return staging.cart_prices_usd(parse_prices(spark, root), table(spark, root, "exchange_rates"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_customers(stg_events(spark, root))


def dim_customers_unique(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_customers_unique(stg_events(spark, root))


def dim_devices(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_devices(stg_events(spark, root))


def dim_locations(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_locations(stg_locations(spark, root))


def dim_locations_unique(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_locations_unique(stg_locations(spark, root))


def dim_options(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_options(stg_options(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_date(stg_events(spark, root))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return marts.date_spine(stg_events(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_products(stg_products(spark, root))


def dim_products_unique(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_products_unique(dim_products(spark, root))


def fact_dimensions(staged: DataFrame, landed: Landed) -> dict[str, DataFrame]:
    """The dimensions that the fact refers to."""
    return {
        "dim_customers": marts.dim_customers(staged),
        "dim_date": marts.dim_date(staged),
        "dim_locations": marts.dim_locations(staging.stg_locations(landed.locations)),
        "dim_products": marts.dim_products(staging.stg_products(landed.products)),
    }


def build_fact(spark: SparkSession, root: str, out: str, landed: Landed | None = None,
               staged: DataFrame | None = None, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stage once, build the dimensions the fact needs, and store the fact under ``out``.

    The staged events are stored by event type, so the fact reads one folder. ``staged``
    (from :func:`store_staged`) and ``dims`` are used if they exist already.
    """
    landed = landed or Landed(spark, root)
    if staged is None:
        staged = store_staged(staging.stg_events(landed.summary), f"{out}/stg_events")
    dims = dims or fact_dimensions(staged, landed)
    checkouts = staged.filter(F.col("event_folder") == "checkout_success")
    cart_usd = staging.cart_prices_usd(staging.parse_prices(staging.stg_cart_products(checkouts)), table(spark, root, "exchange_rates"))
    fact = marts.fact_sales_order(
        checkouts, cart_usd, dims["dim_customers"], dims["dim_date"], dims["dim_locations"], dims["dim_products"])
    replace_table(fact, f"{out}/fact_sales_order")
    return spark.read.parquet(f"{out}/fact_sales_order")


def fact_sales_order(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact, stored as a table and read back."""
    return build_fact(spark, root, run_folder(spark, "fact_sales_order"))


def fact_sales_unique(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with exactly one row per checkout line, stored as a table and read back."""
    out = run_folder(spark, "fact_sales_unique")
    landed = Landed(spark, root)
    staged = store_staged(staging.stg_events(landed.summary), f"{out}/stg_events")
    fact = marts.fact_sales_unique(
        staged.filter(F.col("event_folder") == "checkout_success"), table(spark, root, "exchange_rates"),
        marts.dim_customers_unique(staged),
        marts.dim_locations_unique(staging.stg_locations(landed.locations)),
        marts.dim_products_unique(marts.dim_products(staging.stg_products(landed.products))))
    return materialize(fact, f"{out}/fact_sales_unique")


def product_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_funnel_by_day(stg_events(spark, root))


def top_search_terms(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_search_terms(stg_events(spark, root))


def recommendation_click_through(spark: SparkSession, root: str) -> DataFrame:
    return reports.recommendation_click_through(stg_events(spark, root))


def fact_sales_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The fact written partitioned by event date and clustered by customer and product keys."""
    out = run_folder(spark, "fact_sales_partitioned")
    fact = build_fact(spark, root, out)
    marts.write_fact_partitioned(fact, f"{out}/fact_by_date")
    return spark.read.parquet(f"{out}/fact_by_date").select(*marts.FACT_COLUMNS, "event_date")


def star_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "star_quality_checks")
    landed = Landed(spark, root)
    staged = materialize(staging.stg_events(landed.summary), f"{out}/stg_events")
    return reports.star_quality_checks([
        ("stg_events", "event_id", staged),
        ("dim_customers", "customer_key", marts.dim_customers(staged)),
        ("dim_devices", "device_key", marts.dim_devices(staged)),
        ("dim_locations", "location_key", marts.dim_locations(staging.stg_locations(landed.locations))),
        ("dim_options", "option_key", marts.dim_options(staging.stg_options(staged))),
        ("dim_products", "product_key", marts.dim_products(staging.stg_products(landed.products))),
    ])


def source_freshness(spark: SparkSession, root: str, warn_hours: float = 24.0,
                     error_hours: float = 72.0) -> DataFrame:
    """Freshness of the loaded events as of the latest arrival notice (the load time).

    Only that one timestamp reaches the driver.
    """
    as_of = table(spark, root, "file_arrivals").agg(F.max("arrived_at")).first()[0]
    return reports.source_freshness(landed_summary(spark, root), F.lit(as_of).cast("timestamp"),
                                    warn_hours, error_hours)


def daily_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "daily_sales_by_country")
    landed = Landed(spark, root)
    locations = marts.dim_locations(staging.stg_locations(landed.locations))
    return reports.daily_sales_by_country(build_fact(spark, root, out, landed), locations)


def product_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "product_sales_ranking")
    return reports.product_sales_ranking(build_fact(spark, root, out))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_event_counts(stg_events(spark, root))


def upsert_ip_locations(spark: SparkSession, root: str) -> DataFrame:
    """Merge a fresh geolocation batch into the stored ``ip_locations`` table by IP.

    The stored table is the landed one. The merged rows are staged first and the
    stored table is then rewritten from the staged copy, so the table is updated in
    place without a job that reads and overwrites the same folder.
    """
    out = run_folder(spark, "upsert_ip_locations")
    table_path = f"{out}/ip_locations"
    stored = materialize(landed_locations(spark, root), table_path)
    batch = materialize(ip_locations(spark, root), f"{out}/batch")
    merged = materialize(geo.upsert_ip_locations(stored, batch), f"{out}/staged_merge")
    replace_table(merged, table_path)
    return spark.read.parquet(table_path)


# Models stored as tables; the other staging models are exposed as views over them.
PUBLISHED_TABLES = ("stg_events", "dim_customers", "dim_date", "dim_devices", "dim_locations",
                    "dim_options", "dim_products", "fact_sales_order")
PUBLISHED_VIEWS = ("stg_locations", "stg_products", "stg_cart_products", "stg_options")


def publish_star_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store staged events and the marts as tables under ``out`` and register the other
    staging models as temporary views; returns (model, kind, row_count) per model."""
    landed = Landed(spark, root)
    staged = store_staged(staging.stg_events(landed.summary), f"{out}/stg_events")
    locations = staging.stg_locations(landed.locations)
    products = staging.stg_products(landed.products)
    options = staging.stg_options(staged)
    views = {"stg_locations": locations, "stg_products": products,
             "stg_cart_products": staging.stg_cart_products(staged), "stg_options": options}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    dims = fact_dimensions(staged, landed) | {
        "dim_devices": marts.dim_devices(staged), "dim_options": marts.dim_options(options)}
    dims = {name: materialize(df, f"{out}/{name}") for name, df in dims.items()}
    stored = {"stg_events": staged, "fact_sales_order": build_fact(spark, root, out, landed, staged, dims)} | dims
    counts = [stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit("table").alias("kind"), "row_count") for name in PUBLISHED_TABLES]
    counts += [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit("view").alias("kind"), "row_count") for name in PUBLISHED_VIEWS]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def publish_star(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema into a fresh run folder."""
    return publish_star_to(spark, root, run_folder(spark, "publish_star"))
