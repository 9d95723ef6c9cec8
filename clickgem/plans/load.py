"""Jobs over the landing bucket: routing, exactly-once loads, landed tables and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.operators import load_profile as prof
from clickgem.plans.crawl import run_crawl
from clickgem.plans.ingest import ip_locations
from clickgem.plans.inputs import landed_locations, landed_products, landed_summary, loaded, raw_events, table
from clickgem.session import run_folder, use_utc
from clickgem.sources.tables import materialize, stream_table
from clickgem.streaming import landing


def notice_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``file_arrivals`` notices as a stream."""
    use_utc(spark)
    return stream_table(spark, root, "file_arrivals", max_files_per_trigger)


def route_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.route_landing_files(table(spark, root, "file_arrivals"))


def run_loader(spark: SparkSession, root: str, out: str) -> landing.LandingLoader:
    return landing.run_landing_stream(notice_stream(spark, root), table(spark, root, "landing_lines"), out)


def load_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream every notice through the exactly-once loader; return the loaded lines."""
    loader = run_loader(spark, root, run_folder(spark, "load_landing_files"))
    return loader.read_loaded(spark)


def load_once(spark: SparkSession, root: str) -> DataFrame:
    """Per routed file: the generation the stream loaded, its notices and lines contributed."""
    loader = run_loader(spark, root, run_folder(spark, "load_once"))
    ledger = loader.read_ledger(spark)
    notices = table(spark, root, "file_arrivals").groupBy("file_name").agg(F.count(F.lit(1)).alias("notices"))
    lines = loader.read_loaded(spark).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_loaded"))
    return ledger.join(notices, "file_name", "left").join(lines, "file_name", "left").select(
        "file_name", "table_name", "generation", F.col("notices").cast("bigint"),
        F.coalesce(F.col("lines_loaded"), F.lit(0)).cast("bigint").alias("lines_loaded"))


def stream_event_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Running event counts per collection over the loader's summary lines, as a stream."""
    out = run_folder(spark, "stream_event_distribution")
    loader = run_loader(spark, root, f"{out}/loader")
    return landing.running_event_counts(loader, spark, f"{out}/counts")


def read_landed_events(spark: SparkSession, root: str) -> DataFrame:
    return landed_summary(spark, root)


def read_landed_locations(spark: SparkSession, root: str) -> DataFrame:
    return landed_locations(spark, root)


def read_landed_products(spark: SparkSession, root: str) -> DataFrame:
    return landed_products(spark, root)


def loaded_event_distribution(spark: SparkSession, root: str) -> DataFrame:
    return prof.loaded_event_distribution(landed_summary(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.null_profile(landed_summary(spark, root))


def distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.distinct_profile(landed_summary(spark, root))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_profile(landed_summary(spark, root))


def location_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.location_profile(landed_locations(spark, root))


def product_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.product_profile(landed_products(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.row_counts(loaded(spark, root), landing.RAW_TABLES)



def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source record counts (restored events, geolocated IPs, crawled products) against loaded rows."""
    out = run_folder(spark, "reconcile_counts")
    events = raw_events(spark, root).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("summary").alias("table_name"), F.col("n").alias("source_count"))
    locs = materialize(ip_locations(spark, root), f"{out}/ip_locations").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("ip_locations").alias("table_name"), F.col("n").alias("source_count"))
    prods = run_crawl(spark, root, f"{out}/crawl").details.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("product_details").alias("table_name"), F.col("n").alias("source_count"))
    source = events.unionByName(locs).unionByName(prods)
    return prof.reconcile_counts(source, row_counts(spark, root))
