"""Jobs over the devices behind the loaded events: visits, campaigns, carts, owners, products."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickgem.operators import visitors
from clickgem.plans.inputs import table
from clickgem.plans.warehouse import stg_events
from clickgem.session import run_folder
from clickgem.sources.tables import materialize


def storage(spark: SparkSession, job: str) -> Callable[[DataFrame, str], DataFrame]:
    """Stores intermediate tables under a fresh run folder and reads them back."""
    out = run_folder(spark, job)
    return lambda df, name: materialize(df, f"{out}/{name}")


def device_visits(spark: SparkSession, root: str) -> DataFrame:
    return visitors.device_visits(stg_events(spark, root))


def attribute_purchases(spark: SparkSession, root: str) -> DataFrame:
    return visitors.attribute_purchases(stg_events(spark, root), table(spark, root, "exchange_rates"))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return visitors.abandoned_carts(stg_events(spark, root), table(spark, root, "exchange_rates"))


def resolve_visitors(spark: SparkSession, root: str) -> DataFrame:
    return visitors.resolve_visitors(stg_events(spark, root), storage(spark, "resolve_visitors"))


def products_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    return visitors.products_viewed_together(stg_events(spark, root), storage(spark, "products_viewed_together"))
