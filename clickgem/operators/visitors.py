"""What devices did: visits, the campaigns behind their purchases, abandoned carts, shared owners.

A device is a ``device_id`` other than null and ``''``. Where time matters, only events whose
``time_stamp`` is integer text count; stamps that no date can show come out as null times.
Repeated event rows change nothing. One device (a shared terminal, a crawler) may hold a large
share of all events, so events are summed up by time before a device's history is put in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickgem.functions.calendar import datable, epoch_number
from clickgem.operators.components import connected_components
from clickgem.operators.marts import distinct_lines, priced_lines

CART_EVENTS = ("view_shopping_cart", "checkout")
PURCHASE = "checkout_success"
PRODUCT_VIEW = "view_product_detail"
GUEST = "0"


def present(c: str) -> Column:
    """The column's text, null if empty."""
    return F.when(F.col(c) != "", F.col(c))


def time_of(seconds: str) -> Column:
    return F.timestamp_seconds(datable(F.col(seconds)))


def device_visits(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a device's events without a pause of more than ``gap_minutes``.

    Events within one slot of the clock as long as the gap always belong together, so the
    first and last event of each slot decide where visits begin. A device has no more of those
    than slots have passed, however many events it has.
    """
    gap = 60 * gap_minutes
    at = F.col("at")
    events = staged.select(
        "device_id", epoch_number(F.col("time_stamp")).alias("at"), "event_id",
        F.when(F.col("collection") == PRODUCT_VIEW, present("product_id")).alias("viewed"),
        F.coalesce(F.col("collection") == PURCHASE, F.lit(False)).alias("bought"))
    # The lowest numbers have no full slot and share one.
    slot = F.coalesce(F.try_subtract(at, F.pmod(at, F.lit(gap))), F.lit(-1 << 63))
    events = events.where((F.col("device_id") != "") & at.isNotNull()).withColumn("slot", slot)

    in_order = Window.partitionBy("device_id").orderBy("slot")
    pause = F.try_subtract("first", F.lag("last").over(in_order))
    slots = events.groupBy("device_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    starts = slots.withColumn("begins", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    # The first slot has no pause before it; a pause too long for a number is one, too.
    visits = starts.select("device_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("start"))
    return events.join(visits, ["device_id", "slot"]).groupBy("device_id", "start").agg(
        F.max("at").alias("end"), F.count_distinct("event_id").alias("events"),
        F.count_distinct("viewed").alias("products_viewed"), F.bool_or("bought").alias("purchased"),
    ).select("device_id", time_of("start").alias("visit_start"), time_of("end").alias("visit_end"),
             "events", "products_viewed", "purchased")


def attribute_purchases(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Every purchase with the last campaign its device came through, and its revenue in dollars.

    Touches and purchases are put in one order by device and time, and each purchase takes the
    touch before it. Touches of one second count as one (the greatest by text), so a device has
    at most one a second. Purchases without a device or a time match no touch and stay.
    """
    bought = staged.where(F.col("collection") == PURCHASE).distinct()
    purchases = priced_lines(
        bought.select("event_id", "order_id", present("device_id").alias("device_id"), epoch_number(F.col("time_stamp")).alias("at"),
                      F.md5(F.to_json(F.struct(*bought.columns))).alias("row"), F.explode_outer(distinct_lines()).alias("l")), rates,
    ).groupBy("row", "event_id", "order_id", "device_id", "at").agg(F.sum("price_usd").alias("revenue_usd"))

    came = staged.where((F.col("device_id") != "") & ~F.col("utm_source").isin("", "False"))
    touches = came.groupBy("device_id", epoch_number(F.col("time_stamp")).alias("at")).agg(
        F.max(F.struct("utm_source", "utm_medium")).alias("t")).where("at is not null")
    touch = F.struct("t.utm_source", "t.utm_medium", "at").alias("touch")
    matched = purchases.where("device_id is not null and at is not null")
    history = touches.select("device_id", "at", touch).unionByName(matched, allowMissingColumns=True)
    until_now = Window.partitionBy("device_id").orderBy("at", F.col("touch").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    credited = history.withColumn("credit", F.last("touch", ignorenulls=True).over(until_now)).where("touch is null").drop("touch")
    rest = purchases.where("device_id is null or at is null")
    return credited.unionByName(rest, allowMissingColumns=True).select(
        "event_id", "order_id", "credit.utm_source", "credit.utm_medium",
        time_of("credit.at").alias("touched_at"), "revenue_usd")


def abandoned_carts(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Devices whose last cart holds a line and was not followed by a purchase.

    The cart events of a device's latest second make up its last cart. Everything is summed up
    first by line, then by second, then by device; events are never joined with each other.
    """
    at = epoch_number(F.col("time_stamp"))
    events = staged.withColumn("at", at).where((F.col("device_id") != "") & F.col("at").isNotNull())
    lines = events.where(F.col("collection").isin(*CART_EVENTS)).select(
        "device_id", "at", present("email_address").alias("email_address"), F.explode_outer(distinct_lines()).alias("l"))
    lines = lines.groupBy("device_id", "at", "l").agg(F.max("email_address").alias("email_address"))
    carts = priced_lines(lines, rates).groupBy("device_id", "at").agg(
        F.count("l").alias("cart_lines"), F.sum("price_usd").alias("value_usd"), F.max("email_address").alias("email_address"))
    bought = events.where(F.col("collection") == PURCHASE).select("device_id", F.col("at").alias("bought_at"))
    cart = F.struct("at", "cart_lines", "value_usd", "email_address").alias("cart")
    last = carts.select("device_id", cart).unionByName(bought, allowMissingColumns=True).groupBy("device_id").agg(
        F.max("cart").alias("cart"), F.max("bought_at").alias("bought_at"))
    return last.where("cart.cart_lines > 0 and (bought_at is null or bought_at < cart.at)").select(
        "device_id", "cart.email_address", time_of("cart.at").alias("cart_at"), "cart.cart_lines", "cart.value_usd")


def resolve_visitors(staged: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Devices with the visitor they belong to: those that share customer ids or email addresses.

    Each id or address links its devices to the smallest of them, so one used by very many
    devices makes a link for each and no pairs. The guest id links nothing. ``store(df, name)``
    writes a table and returns it read back.
    """
    customer = F.when(F.col("customer_id") != GUEST, present("customer_id"))
    email = F.lower(F.trim("email_address"))
    seen = store(staged.where(F.col("device_id") != "").select(
        "device_id", customer.alias("customer"), F.when(email != "", email).alias("email")).distinct(), "seen")
    keys = seen.select("device_id", F.explode(F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")))).alias("key"))
    keys = keys.where("key.value is not null").select("device_id", "key.*").distinct()
    hubs = keys.groupBy("kind", "value").agg(F.min("device_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    found = connected_components(keys.join(hubs, ["kind", "value"]).select("device_id", "hub"), store)
    owned = store(seen.select("device_id").distinct().join(found.toDF("device_id", "visitor_id"), "device_id", "left")
                  .withColumn("visitor_id", F.coalesce("visitor_id", "device_id")), "owned")
    sizes = owned.groupBy("visitor_id").agg(F.count("*").alias("devices"))
    return owned.join(sizes, "visitor_id").select("device_id", "visitor_id", "devices")


# Products of one device that a task pairs at once.
BLOCK = 500


def products_viewed_together(staged: DataFrame, store: Callable[[DataFrame, str], DataFrame], block: int = BLOCK) -> DataFrame:
    """Every pair of products that a device viewed both of, with the number of such devices.

    ``similarity`` is their share among the devices that viewed either. The products of a device
    that viewed more than ``block`` are cut into blocks, and each pair of blocks is paired on its
    own, so its work is spread over tasks. Counts are added up before they are shuffled.
    """
    views = store(staged.where(
        (F.col("collection") == PRODUCT_VIEW) & (F.col("device_id") != "") & F.col("product_id").rlike(r"^[0-9]+\z"),
    ).select("device_id", "product_id").distinct(), "views")
    wide = views.groupBy("device_id").agg(F.count("*").alias("n")).where(F.col("n") > block).select(
        "device_id", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    placed = views.join(wide, "device_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = store(placed.select("device_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product_id"), "cells")
    cell = ["device_id", "low", "high"]
    one, two = cells.withColumnsRenamed({"own": "own_a", "product_id": "product_a"}), cells.withColumnsRenamed({"own": "own_b", "product_id": "product_b"})
    pairs = one.join(two, cell).where("product_a < product_b and (low = high or own_a <> own_b)")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("devices_both"))
    viewers = views.groupBy("product_id").agg(F.count("*").alias("n"))
    counted = both.join(viewers.toDF("product_a", "n_a"), "product_a").join(viewers.toDF("product_b", "n_b"), "product_b")
    return counted.select("product_a", "product_b", "devices_both",
                          (F.col("devices_both") / (F.col("n_a") + F.col("n_b") - F.col("devices_both"))).alias("similarity"))
