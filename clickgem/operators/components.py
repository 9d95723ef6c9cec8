"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Columns ``node, component`` (the smallest node reachable) for each node of a link.

    ``links`` has two columns of node ids of one type. ``store(df, name)`` writes a table and
    returns it read back.

    In each pass every node takes the name of the neighbour that comes first in an order drawn
    anew for the pass, or keeps its own if it comes first itself; links between nodes of one
    name go. As the order is random, about half of the nodes lose their names whatever the
    graph's shape, so the passes grow with the logarithm of its size: a chain of 1,000 nodes
    takes about ten. A node with very many links is reduced by partial minima, and its links
    are never gathered in one place.
    """
    a, b = F.col("a"), F.col("b")
    links = links.toDF("a", "b").where(a != b)
    links = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links_0")
    renames: list[DataFrame] = []
    while not links.isEmpty():
        k = len(renames)

        def place(node: Column) -> Column:
            return F.xxhash64(node, F.lit(k))

        both = links.union(links.select("b", "a")).withColumn("place", place(b))
        first = both.groupBy("a").agg(F.min("place").alias("place"), F.min_by("b", "place").alias("b"))
        names = store(first.select(a.alias("node"), F.when(place(a) <= F.col("place"), a).otherwise(b).alias("name")), f"names_{k}")
        renames.append(names)
        links = store(
            links.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b").where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), f"links_{k + 1}")
    if not renames:
        return links.select(a.alias("node"), b.alias("component"))
    # Follow the names from the last pass, with the fewest nodes, back to the first.
    found = renames.pop()
    for k, names in reversed(list(enumerate(renames))):
        later = found.toDF("name", "last")
        found = store(names.join(later, "name", "left").select("node", F.coalesce("last", "name").alias("name")), f"found_{k}")
    smallest = found.groupBy("name").agg(F.min("node").alias("component"))
    return found.join(smallest, "name").select("node", "component")
