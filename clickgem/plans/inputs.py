"""Input tables and the shared upstream steps every job builds on."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.session import use_utc
from clickgem.sources.landed import read_landed_events, read_landed_inferred
from clickgem.sources.raw_events import restore_raw_events
from clickgem.sources.tables import read_table
from clickgem.schemas import LOCATION_FIELDS, PRODUCT_FIELDS
from clickgem.streaming.landing import loaded_lines, table_lines


def table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A named input table."""
    use_utc(spark)
    return read_table(spark, root, name, columns)


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The restored raw event table (one row per event id) of the ``event_docs`` dump."""
    return restore_raw_events(table(spark, root, "event_docs")).events


def loaded(spark: SparkSession, root: str) -> DataFrame:
    """Every line the landing loader appends, decided from the complete notice log."""
    return loaded_lines(table(spark, root, "file_arrivals"), table(spark, root, "landing_lines"))


class Landed:
    """The three landed raw tables, read in place from the landing files.

    Each table is parsed on first use; the product and location tables infer
    their column types with one aggregate pass each.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.arrivals = table(spark, root, "file_arrivals")
        self.contents = table(spark, root, "landing_lines")

    def lines(self, name: str) -> DataFrame:
        return table_lines(self.arrivals, self.contents, name)

    @cached_property
    def summary(self) -> DataFrame:
        return read_landed_events(self.lines("summary"), loaded=F.col("notices") > 0)

    @cached_property
    def locations(self) -> DataFrame:
        return read_landed_inferred(self.lines("ip_locations"), LOCATION_FIELDS)

    @cached_property
    def products(self) -> DataFrame:
        return read_landed_inferred(self.lines("product_details"), PRODUCT_FIELDS)


def landed_summary(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).summary


def landed_locations(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).locations


def landed_products(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).products
