"""Mixing sources to target weights by entropy balancing.

Sources share the corpus's words by weight, but none gets more than a given multiple of its
own words; what it cannot use goes to the others by weight. Each document then gets a rate,
the expected number of its copies. Of all rates between 0 and the multiple that meet a
source's target, entropy balancing takes those closest to one copy each. They are an
exponential tilt of the documents' sizes, with one parameter a source, which Newton steps
find from the convex dual problem.

A document's rate depends only on its source and size, so the steps run on counts of equal
sizes, one task a source. (A source of W words has fewer than sqrt(2 W) different sizes.)
Rates are rounded to whole copies so that the sums follow the rates: over the sizes of a
source, over the parts of one size, and over the documents of a part.

A null or empty text has no words, keeps one copy and adds nothing. Null is a source of its
own. The result depends on the rows alone, so reruns agree; repeated rows may differ in
their copies by one. Other columns are never read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgem.llm.text import extended, per_batch, texts
from clickgem.llm.workspace import Workspace

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Documents of one source and size that are numbered in one task.
PART = 5000


def document_sizes(docs: DataFrame, source: str, text: str, keep: list[str | Column]) -> DataFrame:
    """Columns ``keep``, then ``source, size, draw``; the draw is the document's place among equals."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = pa.array([len(t.split()) for t in texts(batch, "_text")], pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes], [*batch.schema.names[:-1], "_size"])

    rows = docs.select(*keep, F.col(source).alias("_source"), F.xxhash64(text, *keep).alias("_draw"), F.col(text).alias("_text"))
    return rows.mapInArrow(per_batch(convert), extended(rows.drop("_text").schema, "_size long"))


def source_targets(totals: DataFrame) -> DataFrame:
    """``source, source_size`` with the column ``target``.

    In the order of how soon sources reach their limit, the share that a unit of weight gets
    from what the earlier ones leave rises up to the first source that stays below its
    limit, and falls from there: the highest share is the right one for all.
    """
    limit = MOST_COPIES * F.col("source_size")
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
        .withColumn("share", F.max(F.col("left") / F.sum("weight").over(later)).over(everything))
        .select("source", "source_size", F.least(limit.cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def rates(sizes: np.ndarray, counts: np.ndarray, target: float) -> np.ndarray:
    """The rate of each size; ``sum(rates * counts * sizes)`` is the target."""
    total = float((sizes * counts).sum())
    if target >= MOST_COPIES * total * (1 - 1e-12):
        return np.where(sizes > 0, float(MOST_COPIES), 1.0)
    x = sizes * (counts.sum() / total)
    goal = target * (counts.sum() / total)
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(200):
        rate = MOST_COPIES / (1 + (MOST_COPIES - 1) * np.exp(np.clip(-tilt * x, -700, 700)))
        slope = float((counts * x * rate).sum()) - goal
        if abs(slope) <= 1e-9 * goal:
            break
        low, high = (tilt, high) if slope < 0 else (low, tilt)
        bend = float((counts * x * x * rate * (1 - rate / MOST_COPIES)).sum())
        step = tilt - slope / bend if bend > 0 else np.nan
        if not low < step < high:  # outside what is known to hold the solution
            step = (low + high) / 2 if np.isfinite(low) and np.isfinite(high) else 2 * tilt + (1 if slope < 0 else -1)
        tilt = step
    return rate


def whole_copies(sizes: np.ndarray, counts: np.ndarray, target: float) -> np.ndarray:
    """Copies of all documents of each size together, as near to the target as single copies allow."""
    copies = np.diff(np.floor(np.cumsum(counts * rates(sizes, counts, target)) + 0.5), prepend=0).astype(np.int64)
    copies = np.clip(copies, 0, MOST_COPIES * counts)
    while True:
        missing = target - float((copies * sizes).sum())
        free = (copies < MOST_COPIES * counts) if missing > 0 else (copies > 0)
        gain = np.where(free & (sizes > 0), abs(missing) - np.abs(abs(missing) - sizes), 0)
        best = int(gain.argmax())
        if gain[best] <= 1e-6:
            return copies
        copies[best] += 1 if missing > 0 else -1


def mix(docs: DataFrame, source: str = "source", text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then ``size, source_size, target, copies``."""
    space = Workspace(docs.sparkSession, "mixing")
    names = docs.select(*keep).columns
    kept = [f"_{i}" for i in range(len(names))]  # no name of theirs can clash with those below
    rows = space.store(document_sizes(docs, source, text, list(keep)).toDF(*kept, "_source", "_draw", "_size"), "sizes")
    counts = space.store(rows.groupBy(F.col("_source").alias("source"), F.col("_size").alias("size")).agg(F.count("*").alias("n")), "counts")
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        sizes, n = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
        if group["source_size"][0] > 0:
            group["all_copies"] = whole_copies(sizes, n, group["target"][0])
        else:
            group["all_copies"] = n
        return group

    same_source = F.col("c.source").eqNullSafe(F.col("t.source"))
    cells = counts.alias("c").join(targets.alias("t"), same_source).select("c.*", "source_size", "target")
    cells = space.store(
        cells.groupBy("source").applyInPandas(solve, extended(cells.schema, "all_copies long")), "cells")

    same = F.col("_source").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size"))
    placed = rows.join(cells, same).withColumn("part", F.pmod("_draw", F.ceil(F.col("n") / PART)))
    cell = ["_source", "_size"]
    parts = placed.groupBy(*cell, "part").agg(F.count("*").alias("in_part"), F.first("n").alias("n"), F.first("all_copies").alias("all_copies"))
    until = F.sum("in_part").over(Window.partitionBy(*cell).orderBy("part"))
    through = lambda count: F.floor(count * F.col("all_copies") / F.col("n"))
    parts = parts.withColumn("until", until).select(
        F.col("_source").alias("p_source"), F.col("_size").alias("p_size"), F.col("part").alias("p_part"), "in_part",
        (through(F.col("until")) - through(F.col("until") - F.col("in_part"))).alias("part_copies"))
    place = F.row_number().over(Window.partitionBy(*cell, "part").orderBy("_draw"))
    share = lambda count: F.floor(count * F.col("part_copies") / F.col("in_part"))
    return (
        placed.withColumn("place", place)
        .join(parts, F.col("_source").eqNullSafe(F.col("p_source")) & (F.col("_size") == F.col("p_size")) & (F.col("part") == F.col("p_part")))
        .select(*[F.col(k).alias(name) for k, name in zip(kept, names)], F.col("_size").alias("size"), "source_size", "target", (share(F.col("place")) - share(F.col("place") - 1)).alias("copies"))
    )


def take_mix(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as the mix has copies of it."""
    key = F.xxhash64(*docs.columns)
    copies = mix(docs, source, text, keep=[key.alias("_key")]).groupBy("_key").agg(F.sum("copies").cast("int").alias("_copies"))
    # Equal rows share a key and their copies; one of them stands for all.
    taken = docs.withColumn("_key", key).join(copies.where("_copies > 0"), "_key").dropDuplicates(["_key"])
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)
