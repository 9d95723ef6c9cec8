"""Jobs over the raw event dump: restore, normalisation, exploration, IPs and product URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.operators import explore, geo, normalize
from clickgem.operators import crawl as crawl_ops
from clickgem.plans.inputs import table
from clickgem.schemas import SUMMARY_COLUMNS
from clickgem.session import run_folder
from clickgem.sources.raw_events import collection_column, restore_projected
from clickgem.sources.raw_events import restore_raw_events as restore
from clickgem.sources.tables import replace_table


def restore_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Restore ``event_docs`` into the raw event table and a quarantine of unreadable lines."""
    out = run_folder(spark, "restore_raw_events")
    docs = table(spark, root, "event_docs")
    restored = restore(docs)
    replace_table(restored.events, f"{out}/raw_events")
    replace_table(restored.quarantine, f"{out}/quarantine")
    events = spark.read.parquet(f"{out}/raw_events")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    # Counted from the stored tables: no third parse of the dump.
    lines, kept, bad = docs.count(), events.count(), quarantine.count()
    counts = spark.createDataFrame([(lines, kept, bad, lines - kept - bad)],
                                   "input_lines bigint, restored bigint, quarantined bigint, repeats bigint")
    replace_table(counts, f"{out}/restore_counts")
    return events


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Summary records of the restored events, normalised during the restore's single parse."""
    # The record's id is the event id, which the restore returns anyway.
    projected = _projected(spark, root, lambda v, doc: normalize.summary_columns(v, doc)[1:])
    return projected.withColumnRenamed("event_id", "_id").select(*SUMMARY_COLUMNS)


def stringify_values(spark: SparkSession, root: str) -> DataFrame:
    return normalize.stringify_values_of(_projected(spark, root, normalize.rendered_values))


def normalize_options(spark: SparkSession, root: str) -> DataFrame:
    return _projected(spark, root, normalize.option_entries)


def normalize_cart(spark: SparkSession, root: str) -> DataFrame:
    return _projected(spark, root, normalize.cart_lines)


def sample_document(spark: SparkSession, root: str) -> DataFrame:
    """The restored document with the lowest event id, found as a top-1 without a dedupe shuffle."""
    return explore.sample_document_of(table(spark, root, "event_docs"))


def _projected(spark: SparkSession, root: str, project) -> DataFrame:
    """Restored events reduced to the columns a job needs; documents never shuffle."""
    return restore_projected(table(spark, root, "event_docs"), project)


def count_documents(spark: SparkSession, root: str) -> DataFrame:
    return explore.count_documents(_projected(spark, root, lambda v, doc: []))


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    return explore.field_profile_of(_projected(spark, root, explore.field_entries))


def time_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.time_range_of(_projected(spark, root, explore.time_stamp_seconds))


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.event_distribution(
        _projected(spark, root, lambda v, doc: [collection_column(v).alias("collection")]))


def option_shape_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.option_shape_distribution_of(_projected(spark, root, explore.option_shape))


def option_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.option_label_distribution_of(_projected(spark, root, explore.option_labels))


def unique_ips(spark: SparkSession, root: str) -> DataFrame:
    return geo.unique_ips_of(_projected(spark, root, geo.ip_text))


def extract_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``unique_ips`` work table and return it."""
    out = run_folder(spark, "extract_unique_ips")
    replace_table(unique_ips(spark, root), f"{out}/unique_ips")
    stored = spark.read.parquet(f"{out}/unique_ips")
    replace_table(row_count_report(stored, "unique_ips"), f"{out}/report")
    return stored


def valid_ips(spark: SparkSession, root: str) -> DataFrame:
    return geo.valid_ips(unique_ips(spark, root))


def geolocate_ips(spark: SparkSession, root: str) -> DataFrame:
    return geo.geolocate_ips(valid_ips(spark, root), table(spark, root, "ip_ranges"))


def ip_locations(spark: SparkSession, root: str) -> DataFrame:
    return geo.geolocate_unique_ips(unique_ips(spark, root), table(spark, root, "ip_ranges"))


def geolocate_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``ip_locations`` table (with its run counts) and return it."""
    out = run_folder(spark, "geolocate_unique_ips")
    ips = spark.read.parquet(_write(unique_ips(spark, root), f"{out}/unique_ips"))
    replace_table(geo.geolocate_unique_ips(ips, table(spark, root, "ip_ranges")), f"{out}/ip_locations")
    replace_table(geo.geolocation_counts(ips), f"{out}/geolocation_counts")
    return spark.read.parquet(f"{out}/ip_locations")


def product_references(spark: SparkSession, root: str) -> DataFrame:
    return crawl_ops.product_references_of(_projected(spark, root, crawl_ops.reference_columns))


def product_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl_ops.product_urls(product_references(spark, root))


def extract_product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``product_urls`` work table that feeds the crawler and return it."""
    out = run_folder(spark, "extract_product_urls")
    replace_table(product_urls(spark, root), f"{out}/product_urls")
    stored = spark.read.parquet(f"{out}/product_urls")
    replace_table(row_count_report(stored, "product_urls"), f"{out}/report")
    return stored


def candidate_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl_ops.candidate_urls(product_urls(spark, root))


def row_count_report(df: DataFrame, name: str) -> DataFrame:
    """One row: the table name and its row count, stored beside a replaced work table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def _write(df: DataFrame, path: str) -> str:
    replace_table(df, path)
    return path
